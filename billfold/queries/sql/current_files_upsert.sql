WITH written AS (
    SELECT * FROM (FROM volume_arrivals UNION ALL BY NAME FROM volume_files)
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY noticed_at DESC NULLS LAST, notice_id DESC) = 1
)
SELECT w.path, w.modification_time, w.length, sha256(w.content) AS content_hash, sha256(f.content) AS listed_hash,
    CASE WHEN f.path IS NULL THEN 'new'
        WHEN w.content IS DISTINCT FROM f.content THEN 'changed'
        ELSE 'same'
    END AS status
FROM written w LEFT JOIN volume_files f ON w.path = f.path
