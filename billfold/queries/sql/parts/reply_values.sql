-- Every value in every usable reply, with its path and JSON type.
WITH RECURSIVE walk AS (
    SELECT request_id, content_hash, endpoint, replied_at, '' AS field_path, []::VARCHAR[] AS above, j AS value
    FROM {{judged_replies}} WHERE usable
    UNION ALL
    SELECT request_id, content_hash, endpoint, replied_at,
        CASE WHEN json_type(walk.value) = 'ARRAY' THEN field_path || '[]'
             ELSE concat_ws('.', nullif(field_path, ''), CASE WHEN regexp_full_match(child.key, '\w+') THEN child.key
                                                              ELSE '`' || replace(child.key, '`', '``') || '`' END)
        END,
        list_append(above, field_path), child.value
    FROM walk, json_each(walk.value) AS child
    WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY')
)
SELECT *, coalesce(json_type(value), 'NULL') AS kind FROM walk WHERE field_path <> ''
