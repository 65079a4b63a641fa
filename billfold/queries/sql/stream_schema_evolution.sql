WITH reply_values AS {{reply_values}}
SELECT * FROM {{inferred_types}}
