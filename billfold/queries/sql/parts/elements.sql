-- One row per layout element.
SELECT content_hash, position,
    CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN e ->> '$.type' END AS element_type,
    CASE WHEN json_type(e, '$.page_id') IN ('BIGINT', 'UBIGINT') THEN
        TRY_CAST(e ->> '$.page_id' AS BIGINT)
    END AS page_id,
    e ->> '$.content' AS content
FROM (SELECT content_hash, unnest(elements) AS e, generate_subscripts(elements, 1)::INT AS position FROM {{layouts}})
