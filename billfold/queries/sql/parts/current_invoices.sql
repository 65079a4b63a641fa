-- The newest version of each invoice.
SELECT * FROM {{invoices}}
WHERE seller_key IS NOT NULL AND number_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_key, number_key ORDER BY replied_at DESC, content_hash DESC) = 1
