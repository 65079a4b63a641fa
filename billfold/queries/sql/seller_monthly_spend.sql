SELECT seller_key, coalesce(nullif(upper(trim(currency, ' ')), ''), 'unknown') AS currency,
    coalesce(strftime(invoice_date, '%Y-%m'), 'unknown') AS invoice_month,
    count(*) AS invoices, count(*) - count(total) AS without_total,
    coalesce(sum(total), 0)::DECIMAL(28, 2) AS spend, coalesce(sum(tax), 0)::DECIMAL(28, 2) AS tax
FROM {{current_invoices}} GROUP BY ALL
