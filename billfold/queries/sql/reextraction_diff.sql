WITH usable AS (
    SELECT *, [number, issued, purchase_order, total::VARCHAR, seller, len(lines)::VARCHAR] AS compared
    FROM {{typed_replies}} WHERE usable
),
retries AS (
    SELECT * FROM usable WHERE request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY replied_at DESC, request_id DESC) = 1
)
SELECT * FROM (
    SELECT content_hash,
        unnest(['invoice_number', 'invoice_date', 'purchase_order', 'total', 'seller_name', 'line_count'])
            AS field_name,
        unnest(usable.compared) AS old_value, unnest(retries.compared) AS new_value,
        usable.endpoint AS old_endpoint, retries.endpoint AS new_endpoint
    FROM usable JOIN retries USING (content_hash) WHERE usable.request_id IS NULL
)
WHERE old_value IS DISTINCT FROM new_value
