SELECT DISTINCT notice_id, path, content_hash, noticed_at,
    (epoch_us(replied_at) - epoch_us(noticed_at)) // 1000000 AS wait_seconds
FROM volume_arrivals JOIN parser_replies ON content_hash = sha256(content)
WHERE replied_at BETWEEN noticed_at AND noticed_at + INTERVAL 24 HOURS
