SELECT * FROM {{archived_texts}}
