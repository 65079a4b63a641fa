WITH candidates AS (
    SELECT content_hash, regexp_extract(info.result, '(?s)\{.*\}') AS candidate
    FROM {{judged_replies}} WHERE request_id IS NULL AND NOT usable AND info.result IS NOT NULL
),
readable AS (SELECT *, CASE WHEN json_valid(candidate) THEN candidate::JSON END AS j FROM candidates),
repairs AS (SELECT content_hash, CASE WHEN {{has_distinct_keys}} THEN candidate END AS result FROM readable)
SELECT content_hash, result IS NOT NULL AS repaired, result,
    result ->> '$.invoice.invoiceNumber' AS invoice_number,
    TRY_CAST(result ->> '$.totals.total' AS DECIMAL(18, 2)) AS total
FROM repairs
