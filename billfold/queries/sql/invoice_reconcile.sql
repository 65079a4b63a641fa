SELECT content_hash,
    CASE WHEN len([l FOR l IN lines IF l.extended_price IS NULL]) = 0 THEN
        coalesce(list_sum([l.extended_price FOR l IN lines]), 0)::DECIMAL(28, 2)
    END AS lines_sum,
    lines_sum = subtotal AS lines_ok,
    subtotal::DECIMAL(28, 2) + tax + shipping = total AS total_ok,
    total = amount_due AS amount_due_ok,
    coalesce(len([l FOR l IN lines IF l.unit_price::DECIMAL(38, 2) * l.quantity_shipped <> l.extended_price]), 0)::INT
        AS bad_price_lines,
    coalesce(len([l FOR l IN lines IF len(l.serial_numbers) NOT IN (0, l.quantity_shipped)]), 0)::INT
        AS bad_serial_lines
FROM {{invoices}}
