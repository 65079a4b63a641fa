SELECT content_hash,
    contains(lower(text), number_key) AS number_found,
    contains(lower(text), nullif(lower(trim(purchase_order, ' ')), '')) AS order_found,
    contains(lower(text), seller_key) AS seller_found,
    contains(replace(text, ',', ''), total::VARCHAR) AS total_found,
    list_unique([lower(trim(s, ' ')) FOR s IN serials IF NOT contains(lower(text), lower(trim(s, ' ')))])::INT
        AS serials_missing
FROM {{invoices}} JOIN {{layouts}} USING (content_hash) WHERE text IS NOT NULL
