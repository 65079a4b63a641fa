WITH tables AS (
    SELECT content_hash, position, regexp_extract_all(content, '(?is)<tr(?:[\s/][^>]*)?>(.*?)</tr\s*>', 1) AS trs
    FROM {{elements}} WHERE element_type = 'table'
),
table_rows AS (
    SELECT content_hash, position, generate_subscripts(trs, 1)::INT AS row_no,
        regexp_extract_all(unnest(trs), '(?is)<t[dh](?:[\s/][^>]*)?>.*?</t[dh]\s*>') AS tds
    FROM tables
),
cells AS (
    SELECT *, lower(td) ^@ '<th' AS is_header,
        regexp_replace(td, '<[^>]*>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&amp;', '&').trim(' ') AS cell_text
    FROM (SELECT *, unnest(tds) AS td, generate_subscripts(tds, 1)::INT AS cell_no FROM table_rows)
)
SELECT content_hash, position, row_no, cell_no, is_header,
    CASE WHEN NOT regexp_matches(td, '(?i)^<[^>]*\scolspan\b') THEN
        max(cell_text) FILTER (row_no = 1 AND is_header) OVER (PARTITION BY content_hash, position, cell_no)
    END AS heading,
    cell_text
FROM cells
