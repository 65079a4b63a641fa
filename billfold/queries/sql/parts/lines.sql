-- One row per line item.
SELECT * EXCLUDE (line), line.*
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS position FROM {{invoices}})
