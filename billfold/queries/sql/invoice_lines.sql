SELECT content_hash, position, number AS invoice_number, currency, line_number, part_number, description,
    quantity_ordered, quantity_shipped, unit_price, extended_price, serial_numbers
FROM {{lines}}
UNION ALL BY NAME
SELECT content_hash, number AS invoice_number, currency FROM {{invoices}} WHERE coalesce(len(lines), 0) = 0
