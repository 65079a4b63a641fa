SELECT endpoint, field_path,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind)
    END AS json_type,
    count(DISTINCT (request_id, content_hash)) AS replies,
    min(replied_at) AS first_seen,
    max(replied_at) AS last_seen,
    regexp_full_match(field_path, concat_ws('|',
        'invoice(\.(invoiceNumber|invoiceDate|purchaseOrderNumber|salesOrderNumber|terms|dueDate))?',
        'invoice\.amountDue(\.(currency|value))?',
        '(seller|buyer|shipTo)(\.(name|address(\[\])?))?',
        'shipTo\.attention',
        'lineItems(\[\](\.(lineNumber|manufacturerPartNumber|description|serialNumbers(\[\])?))?)?',
        'lineItems\[\]\.(quantityOrdered|quantityShipped|unitPrice|extendedPrice)',
        'totals(\.(subtotal|tax|shipping|total|currency))?'
    )) AS declared
FROM {{reply_values}}
GROUP BY ALL
