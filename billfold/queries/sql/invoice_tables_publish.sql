SELECT content_hash, coalesce(strftime(invoice_date, '%Y-%m'), 'unknown') AS invoice_month, number AS invoice_number,
    invoice_date, due_date, purchase_order, seller AS seller_name, buyer AS buyer_name, currency, total, amount_due,
    coalesce(len(lines), 0) AS line_count, len(serials) AS serial_count
FROM {{invoices}}
