WITH documents AS (SELECT content_hash, {{cleaned_lines}} AS lines FROM {{archived_texts}}),
lines AS (SELECT content_hash, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM documents),
runs AS (
    SELECT *, count(*) FILTER (NOT starts_with(line, 'S/N:')) OVER (PARTITION BY content_hash ORDER BY line_no) AS run
    FROM lines
),
items AS (
    SELECT content_hash, run,
        list_transform(string_split(arg_min(line, line_no), '|'), lambda cell: nullif(trim(cell, ' '), '')) AS cells,
        coalesce(string_agg(line[5:], ',' ORDER BY line_no) FILTER (starts_with(line, 'S/N:')), '') AS serials
    FROM runs GROUP BY content_hash, run
)
SELECT content_hash, row_number() OVER (PARTITION BY content_hash ORDER BY run)::INT AS position,
    cells[1] AS line_number, cells[2] AS part_number, cells[3] AS description,
    TRY_CAST(regexp_extract(cells[4], '^-?[0-9]{1,18}$') AS BIGINT) AS quantity_ordered,
    TRY_CAST(regexp_extract(cells[5], '^-?[0-9]{1,18}$') AS BIGINT) AS quantity_shipped,
    TRY_CAST(regexp_extract(replace(cells[6], ',', ''), '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2))
        AS unit_price,
    TRY_CAST(regexp_extract(replace(cells[7], ',', ''), '^-?[0-9]{1,16}([.][0-9]{1,2})?$') AS DECIMAL(18, 2))
        AS extended_price,
    [trim(piece, ' ') FOR piece IN string_split(serials, ',') IF trim(piece, ' ') <> ''] AS serial_numbers
FROM items WHERE len(cells) = 7 AND regexp_full_match(cells[1], '[0-9]+')
