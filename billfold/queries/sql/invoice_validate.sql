SELECT * FROM (
    SELECT content_hash, unnest([
        CASE WHEN number_key IS NULL THEN 'missing_number' END,
        CASE WHEN seller_key IS NULL THEN 'missing_seller' END,
        CASE WHEN total IS NULL THEN 'missing_total' END,
        CASE WHEN invoice_date IS NULL THEN 'bad_invoice_date' END,
        CASE WHEN due_date < invoice_date THEN 'due_before_issue' END,
        CASE WHEN NOT regexp_full_match(coalesce(currency, ''), '[A-Z]{3}') THEN 'bad_currency' END,
        CASE WHEN coalesce(len(lines), 0) = 0 THEN 'no_lines' END
    ]) AS rule
    FROM {{invoices}}
)
WHERE rule IS NOT NULL
