WITH texts AS (SELECT content_hash, text FROM {{layouts}} WHERE text IS NOT NULL),
compared AS (
    SELECT coalesce(seller_key, '') AS seller_key, lower(rules.invoice_number) = number_key AS same_number,
        rules.invoice_date::VARCHAR = issued AS same_date, rules.total = model.total AS same_total
    FROM {{invoices}} model JOIN {{labeled_fields}} rules USING (content_hash)
)
SELECT seller_key, count(*) AS documents, count(*) FILTER (same_number) AS number_agree,
    count(*) FILTER (same_date) AS date_agree, count(*) FILTER (same_total) AS total_agree,
    count(*) FILTER (same_number AND same_date AND same_total) AS all_agree
FROM compared GROUP BY seller_key
