SELECT content_hash,
    CASE WHEN parsed IS NULL THEN 'missing'
         WHEN tree IS NULL THEN 'invalid'
         WHEN coalesce(json_type(tree, '$.document.elements'), 'NULL') = 'NULL' THEN 'no_elements'
         WHEN elements IS NULL THEN 'not_array'
         WHEN len(elements) = 0 THEN 'empty'
         ELSE 'ok'
    END AS status,
    len(elements)::INT AS element_count,
    CASE WHEN json_type(tree, '$.document.pages') = 'ARRAY' THEN json_array_length(tree, '$.document.pages')::INT END
        AS page_count,
    CASE WHEN json_type(tree, '$.metadata.version') = 'VARCHAR' THEN tree ->> '$.metadata.version' END AS version,
    CASE WHEN json_type(tree, '$.error_status') = 'VARCHAR' THEN tree ->> '$.error_status' END AS error_status
FROM {{layouts}}
