SELECT content_hash, path, modification_time, length,
    count(*) OVER copies AS copies,
    (sum(length) OVER copies - length)::BIGINT AS redundant_bytes,
    max(modification_time) OVER copies AS last_seen
FROM {{files}}
WINDOW copies AS (PARTITION BY content_hash)
QUALIFY copy_no = 1
