WITH progress AS (
    SELECT folder, month, length, CASE
        WHEN copy_no > 1 OR content IS NULL THEN 0
        WHEN l.replied_at IS NULL THEN 1
        WHEN NOT regexp_matches(coalesce(text, ''), '[^\t-\r ]') THEN 2
        WHEN r.replied_at IS NULL THEN 3
        WHEN NOT usable THEN 4
        ELSE 5
    END AS reached
    FROM {{files}} f
    LEFT JOIN {{layouts}} l ON l.content_hash = f.content_hash
    LEFT JOIN {{judged_replies}} r ON r.content_hash = f.content_hash AND request_id IS NULL
)
SELECT folder, month, count(*) AS files, sum(length)::BIGINT AS bytes,
    count(*) FILTER (reached >= 1) AS kept, count(*) FILTER (reached >= 2) AS parsed,
    count(*) FILTER (reached >= 3) AS with_text, count(*) FILTER (reached >= 4) AS replied,
    count(*) FILTER (reached >= 5) AS typed
FROM progress GROUP BY folder, month
