WITH priced AS (
    SELECT content_hash, position, upper(trim(part_number, ' ')) AS part_number, upper(trim(currency, ' ')) AS currency,
        unit_price
    FROM {{lines}} WHERE unit_price > 0
),
medians AS (
    SELECT part_number, currency, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
        count(*) AS group_lines
    FROM priced WHERE part_number <> '' AND currency <> '' GROUP BY part_number, currency
)
SELECT * FROM priced JOIN medians USING (part_number, currency)
WHERE group_lines >= 5 AND (unit_price - median_price > median_price OR median_price - unit_price > unit_price)
