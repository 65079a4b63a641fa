SELECT content_hash, endpoint, replied_at,
    CASE WHEN info.error_message IS NOT NULL THEN 'service_error'
         WHEN regexp_full_match(coalesce(info.result, ''), '[\t-\r ]*') THEN 'no_result'
         WHEN NOT valid THEN 'invalid_json'
         ELSE 'not_object'
    END AS reason,
    nullif(regexp_extract(info.error_message, '^([A-Z_]+):', 1), '') AS error_code,
    info.error_message AS error_message,
    info.result AS result
FROM {{judged_replies}} WHERE request_id IS NULL AND NOT usable
