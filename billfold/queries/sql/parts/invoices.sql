-- The usable first replies.
SELECT * FROM {{typed_replies}} WHERE usable AND request_id IS NULL
