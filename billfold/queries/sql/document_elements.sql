SELECT * FROM {{elements}}
