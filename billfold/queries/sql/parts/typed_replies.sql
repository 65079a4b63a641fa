-- Every call with its typed fields and the keys and dates that follow from them.
WITH typed AS (SELECT *, unnest({{typed_fields}}) FROM {{judged_replies}})
SELECT *,
    nullif(lower(trim(seller, ' ')), '') AS seller_key,
    nullif(lower(trim(number, ' ')), '') AS number_key,
    TRY_CAST(regexp_extract(issued, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS invoice_date,
    TRY_CAST(regexp_extract(due, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS due_date,
    coalesce(flatten(list_transform(lines, lambda l: l.serial_numbers)), []) AS serials
FROM typed
