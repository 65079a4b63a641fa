-- The merged type and fill count of each path in the table reply_values.
WITH seen AS (
    SELECT field_path, above, request_id, content_hash, CASE
        WHEN kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value ->> '$' AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN kind IN ('UBIGINT', 'DOUBLE') THEN 'double'
        WHEN kind = 'OBJECT' THEN 'struct'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind <> 'NULL' THEN lower(kind)
    END AS kind
    FROM reply_values
    UNION ALL
    SELECT field_path || '[]', list_append(above, field_path), NULL, NULL, NULL FROM reply_values WHERE kind = 'ARRAY'
),
merged AS (
    SELECT field_path, above,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
             WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
             ELSE 'string'
        END AS data_type,
        count(DISTINCT (request_id, content_hash)) FILTER (kind IS NOT NULL) AS filled_rows
    FROM seen GROUP BY ALL
)
SELECT field_path, data_type, filled_rows FROM merged
WHERE NOT list_has_any(above, (SELECT coalesce(list(field_path), []) FROM merged WHERE data_type = 'string'))
