WITH lines AS (SELECT content_hash, unnest({{cleaned_lines}}) AS line FROM {{layouts}}),
labels AS (SELECT content_hash, lower(regexp_extract(line, '^([^:0-9|<]+):', 1)) AS label FROM lines)
SELECT label, count(DISTINCT content_hash) AS documents, min(content_hash) AS example_hash
FROM labels
WHERE label NOT IN (
    '', 'invoice number', 'invoice no', 'beleg-nr.', 'invoice date', 'issued', 'datum',
    'po number', 'your order', 'bestellung', 'sales order', 'our order', 'auftrag', 'terms', 'zahlungsziel',
    'due date', 'pay by', 'fällig am', 'seller', 'lieferant', 'bill to', 'sold to', 'kunde',
    'ship to', 'deliver to', 'lieferort', 'attention', 'contact', 'zu händen', 'subtotal', 'goods total', 'netto',
    'tax', 'vat', 'steuer', 'shipping', 'freight', 'versand', 'total', 'grand total', 'gesamt',
    'amount due', 'balance', 'offen', 'currency', 'währung'
)
GROUP BY label
