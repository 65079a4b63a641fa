WITH reply_values AS (SELECT * FROM {{reply_values}} WHERE request_id IS NULL)
SELECT field_path, data_type FROM {{inferred_types}}
