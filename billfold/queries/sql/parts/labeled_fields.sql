-- What the label rules read from each row of the table texts.
WITH cleaned AS (SELECT content_hash, array_to_string({{cleaned_lines}}, chr(10)) AS text FROM texts),
found AS (
    SELECT content_hash, text, list_transform(
        ['Invoice Number|Invoice No', 'Invoice Date', 'Due Date', 'PO Number',
            'Seller', 'Bill To', 'Currency', 'Total'],
        lambda label: nullif(trim(regexp_extract(text, '(?im)^(?:' || label || '):(.*)$', 1), ' '), '')
    ) AS v
    FROM cleaned
)
SELECT content_hash,
    v[1] AS invoice_number,
    TRY_CAST(regexp_extract(v[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS invoice_date,
    TRY_CAST(regexp_extract(v[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS due_date,
    v[4] AS purchase_order, v[5] AS seller_name, v[6] AS buyer_name, v[7] AS currency,
    TRY_CAST(regexp_extract(replace(v[8], ',', ''), '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2)) AS total,
    CASE WHEN coalesce(text, '') = '' THEN 'empty text'
         WHEN concat(v[1], invoice_date, due_date, v[4], v[5], v[6], v[7], total) = '' THEN 'no fields'
    END AS error_message
FROM found
