SELECT content_hash, request_id, endpoint, replied_at, usable,
    info.result AS result, info.error_message AS error_message,
    count(*) OVER (PARTITION BY content_hash) AS attempts
FROM {{judged_replies}}
QUALIFY row_number() OVER (
    PARTITION BY content_hash ORDER BY usable DESC, replied_at DESC, request_id DESC NULLS LAST
) = 1
