-- Every call once: first replies have no request_id. valid means JSON without repeated keys.
WITH calls AS (
    SELECT NULL::BIGINT AS request_id, content_hash, replied_at, endpoint, info FROM extractor_replies
    UNION
    SELECT request_id, content_hash, replied_at, endpoint, info FROM extractor_retries
),
readable AS (SELECT *, CASE WHEN json_valid(info.result) THEN info.result::JSON END AS j FROM calls),
checked AS (SELECT *, {{has_distinct_keys}} AS valid FROM readable)
SELECT * EXCLUDE (j), valid AND json_type(j) = 'OBJECT' AS usable, CASE WHEN usable THEN j END AS j FROM checked
