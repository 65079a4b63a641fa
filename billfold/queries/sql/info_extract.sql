WITH texts AS {{archived_texts}}
SELECT * FROM {{labeled_fields}}
