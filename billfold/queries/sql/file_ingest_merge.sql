WITH seen AS (
    SELECT content, path, modification_time, 'listing' AS origin, copy_no FROM {{files}}
    UNION ALL
    SELECT content, path, modification_time, 'arrival', rank() OVER (ORDER BY noticed_at, notice_id)
    FROM volume_arrivals
)
SELECT sha256(content) AS content_hash, path, modification_time, origin,
    count(DISTINCT path) OVER (PARTITION BY content) AS path_count
FROM seen WHERE content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content ORDER BY origin = 'arrival', copy_no) = 1
