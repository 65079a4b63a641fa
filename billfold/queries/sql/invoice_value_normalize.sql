WITH raw AS (
    SELECT content_hash, trim(currency, ' ') AS code,
        list_transform([issued, due], lambda written: try_strptime(
            regexp_extract(trim(written, ' '), '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})$'),
            ['%Y-%m-%d', '%m/%d/%Y', '%d.%m.%Y']
        )::DATE) AS dates,
        CASE WHEN json_type(j, '$.totals.total') <> 'VARCHAR' THEN total ELSE TRY_CAST(replace(regexp_extract(
            j ->> '$.totals.total', '^[ $A-Za-z]*(-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]+)?)[ $A-Za-z]*$', 1
        ), ',', '') AS DECIMAL(18, 2)) END AS total
    FROM {{invoices}}
)
SELECT content_hash, dates[1] AS invoice_date, dates[2] AS due_date, total,
    CASE WHEN regexp_full_match(code, '[A-Za-z]{3}') THEN upper(code) END AS currency
FROM raw
