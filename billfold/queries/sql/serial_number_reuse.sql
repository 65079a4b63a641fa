SELECT serial_number, count(DISTINCT number_key) AS invoice_numbers, count(DISTINCT content_hash) AS documents,
    min(replied_at) AS first_seen, max(replied_at) AS last_seen
FROM (SELECT content_hash, number_key, replied_at, upper(trim(unnest(serials), ' ')) AS serial_number FROM {{invoices}})
WHERE serial_number NOT IN ('', 'N/A')
GROUP BY serial_number HAVING invoice_numbers > 1
