SELECT to_timestamp(epoch_us(noticed_at) // 3600000000 * 3600) AS window_start,
    CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS folder,
    count(*) AS notices, sum(length)::BIGINT AS bytes,
    count(*) FILTER (coalesce(octet_length(content), 0) = 0) AS without_content,
    count(*) FILTER (modification_time < noticed_at - INTERVAL 24 HOURS) AS backdated
FROM (SELECT DISTINCT * FROM volume_arrivals) GROUP BY ALL
