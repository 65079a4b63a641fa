SELECT coalesce(nullif(lower(trim(buyer, ' ')), ''), 'unknown') AS buyer_key,
    coalesce(nullif(upper(trim(j ->> '$.invoice.amountDue.currency', ' ')), ''), 'unknown') AS currency,
    CASE WHEN days > 90 THEN 'over_90' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60' WHEN days > 0 THEN '1-30'
         WHEN days <= 0 THEN 'not_due' ELSE 'unknown'
    END AS bucket,
    count(*) AS invoices, sum(amount_due)::DECIMAL(28, 2) AS amount_due
FROM (SELECT *, DATE '2025-12-31' - due_date AS days FROM {{current_invoices}} WHERE amount_due > 0)
GROUP BY ALL
