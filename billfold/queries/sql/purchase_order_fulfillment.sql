WITH billed AS (
    SELECT content_hash, upper(trim(purchase_order, ' ')) AS po, upper(trim(number, ' ')) AS billed_as, lines
    FROM {{invoices}} WHERE po <> '' AND billed_as <> ''
    QUALIFY row_number() OVER (PARTITION BY po, billed_as ORDER BY replied_at DESC, content_hash DESC) = 1
),
per_invoice AS (
    SELECT po, content_hash, upper(trim(l.part_number, ' ')) AS part_number,
        sum(coalesce(l.quantity_ordered, 0)) AS wanted, sum(coalesce(l.quantity_shipped, 0)) AS sent
    FROM (SELECT *, unnest(lines) AS l FROM billed) GROUP BY ALL
)
SELECT po AS purchase_order, part_number, count(*) AS invoices, max(wanted)::BIGINT AS ordered,
    sum(sent)::BIGINT AS shipped, ordered - shipped AS outstanding
FROM per_invoice WHERE part_number <> '' GROUP BY po, part_number HAVING outstanding <> 0
