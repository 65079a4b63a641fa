WITH last_calls AS (
    SELECT *, count(*) OVER calls AS attempts, bool_or(usable) OVER calls AS answered
    FROM {{judged_replies}}
    WINDOW calls AS (PARTITION BY content_hash)
    QUALIFY row_number() OVER (calls ORDER BY replied_at DESC, request_id DESC NULLS LAST) = 1
)
SELECT content_hash, coalesce(attempts, 0) AS attempts, last_calls.replied_at AS last_attempt_at,
    info.error_message AS last_error, text
FROM {{layouts}} LEFT JOIN last_calls USING (content_hash)
WHERE regexp_matches(text, '[^\t-\r ]') AND answered IS NOT TRUE
