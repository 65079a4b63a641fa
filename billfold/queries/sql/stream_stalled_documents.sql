SELECT content_hash, replied_at AS parsed_at, replied_at + INTERVAL 1 HOUR AS deadline
FROM parser_replies p
WHERE NOT EXISTS (
    SELECT 1 FROM extractor_replies e
    WHERE e.content_hash = p.content_hash AND e.replied_at BETWEEN p.replied_at AND p.replied_at + INTERVAL 1 HOUR
)
