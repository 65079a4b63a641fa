WITH contents AS (
    SELECT content_hash, arg_min(path, copy_no) AS path, max(modification_time) AS last_copy
    FROM {{files}} WHERE content IS NOT NULL GROUP BY content_hash
)
SELECT content_hash, path IS NOT NULL AS has_file, p.replied_at IS NOT NULL AS has_parse,
    e.replied_at IS NOT NULL AS has_extract, path, greatest(last_copy, p.replied_at, e.replied_at) AS last_activity
FROM contents FULL JOIN parser_replies p USING (content_hash) FULL JOIN extractor_replies e USING (content_hash)
WHERE NOT (has_file AND has_parse AND has_extract)
