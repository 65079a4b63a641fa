SELECT content_hash, first_value(content_hash) OVER versions AS original_hash, seller_key, number_key,
    (total::DECIMAL(19, 2) - first_value(total) OVER versions)::DECIMAL(19, 2) AS total_change,
    count(*) OVER (PARTITION BY seller_key, number_key) AS copies
FROM {{invoices}} WHERE seller_key IS NOT NULL AND number_key IS NOT NULL
WINDOW versions AS (PARTITION BY seller_key, number_key ORDER BY replied_at, content_hash)
QUALIFY row_number() OVER versions > 1
