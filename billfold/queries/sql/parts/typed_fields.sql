-- The header fields and line items of the JSON object j, as one struct.
{
    number: j ->> '$.invoice.invoiceNumber',
    issued: j ->> '$.invoice.invoiceDate',
    due: j ->> '$.invoice.dueDate',
    purchase_order: j ->> '$.invoice.purchaseOrderNumber',
    amount_due: TRY_CAST(j ->> '$.invoice.amountDue.value' AS DECIMAL(18, 2)),
    seller: j ->> '$.seller.name',
    buyer: j ->> '$.buyer.name',
    subtotal: TRY_CAST(j ->> '$.totals.subtotal' AS DECIMAL(18, 2)),
    tax: TRY_CAST(j ->> '$.totals.tax' AS DECIMAL(18, 2)),
    shipping: TRY_CAST(j ->> '$.totals.shipping' AS DECIMAL(18, 2)),
    total: TRY_CAST(j ->> '$.totals.total' AS DECIMAL(18, 2)),
    currency: j ->> '$.totals.currency',
    lines: CASE WHEN json_type(j, '$.lineItems') = 'ARRAY' THEN
    list_transform(json_extract(j, '$.lineItems[*]'), lambda l: {
        line_number: l ->> '$.lineNumber',
        part_number: l ->> '$.manufacturerPartNumber',
        description: l ->> '$.description',
        quantity_ordered: TRY_CAST(regexp_extract(l ->> '$.quantityOrdered', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT),
        quantity_shipped: TRY_CAST(regexp_extract(l ->> '$.quantityShipped', '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT),
        unit_price: TRY_CAST(l ->> '$.unitPrice' AS DECIMAL(18, 2)),
        extended_price: TRY_CAST(l ->> '$.extendedPrice' AS DECIMAL(18, 2)),
        serial_numbers: CASE WHEN json_type(l, '$.serialNumbers') = 'ARRAY' THEN l ->> '$.serialNumbers[*]' END
    }) END
}
