-- The newest label for each document and key field.
SELECT * FROM field_labels
WHERE field_name IN ('invoice_number', 'invoice_date', 'purchase_order', 'total')
QUALIFY row_number() OVER (PARTITION BY content_hash, field_name ORDER BY labeled_at DESC, label_id DESC) = 1
