WITH pairs AS (
    SELECT endpoint, field_name, nullif(trim(field_value, ' '), '') AS label, nullif(trim(CASE field_name
        WHEN 'invoice_number' THEN number WHEN 'invoice_date' THEN issued WHEN 'purchase_order' THEN purchase_order
        ELSE total::VARCHAR
    END, ' '), '') AS extracted
    FROM {{invoices}} JOIN {{current_labels}} USING (content_hash)
)
SELECT endpoint, field_name, count(*) AS labeled,
    count(*) FILTER (label IS NOT DISTINCT FROM extracted) AS correct, count(*) FILTER (label <> extracted) AS wrong,
    count(label) FILTER (extracted IS NULL) AS missed, count(extracted) FILTER (label IS NULL) AS spurious,
    correct / labeled AS accuracy
FROM pairs GROUP BY endpoint, field_name
