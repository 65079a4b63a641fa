WITH fields AS (
    SELECT *, strftime(make_timestamp(epoch_us(replied_at)), '%Y-%m') AS month, unnest([
        'invoice.invoiceNumber', 'invoice.invoiceDate', 'invoice.purchaseOrderNumber', 'invoice.salesOrderNumber',
        'invoice.dueDate', 'invoice.amountDue.value', 'seller.name', 'buyer.name', 'shipTo.attention',
        'shipTo.address', 'lineItems', 'totals.total', 'totals.currency'
    ]) AS field_path
    FROM {{invoices}}
)
SELECT endpoint, month, field_path, count(*) AS invoices,
    count(*) FILTER (CASE
        WHEN field_path = 'totals.total' THEN total IS NOT NULL
        WHEN field_path = 'invoice.amountDue.value' THEN amount_due IS NOT NULL
        WHEN field_path IN ('shipTo.address', 'lineItems') THEN json_array_length(j, '$.' || field_path) > 0
        ELSE trim(j ->> ('$.' || field_path), ' ') <> ''
    END) AS filled,
    filled / invoices AS fill_rate
FROM fields GROUP BY endpoint, month, field_path
