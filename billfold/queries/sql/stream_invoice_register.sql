SELECT seller_key, number_key, content_hash, replied_at, currency, total,
    count(*) OVER pair AS versions, min(replied_at) OVER pair AS first_seen
FROM {{invoices}} WHERE seller_key IS NOT NULL AND number_key IS NOT NULL
WINDOW pair AS (PARTITION BY seller_key, number_key)
QUALIFY row_number() OVER (pair ORDER BY replied_at DESC, content_hash DESC) = 1
