WITH fields AS (
    SELECT content_hash, unnest(['invoice_number', 'invoice_date', 'purchase_order', 'total']) AS field_name,
        unnest([number, issued, purchase_order, total::VARCHAR]) AS extracted
    FROM {{typed_replies}} WHERE request_id IS NULL
),
merged AS (
    SELECT *, CASE WHEN label_id IS NULL THEN extracted ELSE field_value END AS final
    FROM fields LEFT JOIN {{current_labels}} USING (content_hash, field_name)
)
SELECT content_hash,
    max(final) FILTER (field_name = 'invoice_number') AS invoice_number,
    max(final) FILTER (field_name = 'invoice_date') AS invoice_date,
    max(final) FILTER (field_name = 'purchase_order') AS purchase_order,
    max(final) FILTER (field_name = 'total') AS total,
    count(label_id)::INT AS reviewed_fields,
    (count(*) FILTER (final IS DISTINCT FROM extracted))::INT AS corrected_fields
FROM merged GROUP BY content_hash
