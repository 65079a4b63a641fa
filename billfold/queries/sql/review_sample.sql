WITH unlabeled AS (
    SELECT content_hash, endpoint, coalesce(seller_key, '') AS seller_key
    FROM {{invoices}} WHERE content_hash NOT IN (SELECT content_hash FROM field_labels)
)
SELECT *, count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 3) AS weight
FROM unlabeled
WINDOW stratum AS (PARTITION BY endpoint, seller_key)
QUALIFY row_number() OVER (stratum ORDER BY content_hash) <= 3
