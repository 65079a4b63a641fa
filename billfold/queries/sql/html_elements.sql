WITH visible AS (
    SELECT page_id, regexp_replace(
        regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
        '(?is)<script([\s/][^>]*)?>.*?</script\s*>|<style([\s/][^>]*)?>.*?</style\s*>', '', 'g'
    ) AS html
    FROM pages
),
split AS (
    SELECT page_id,
        html.regexp_replace('(?i)</?(title|h1|p|li)([\s/][^>]*)?>', chr(1) || '\0', 'g').string_split(chr(1)) AS pieces
    FROM visible
),
elements AS (
    SELECT page_id, place, lower(regexp_extract(piece, '^<(\w+)', 1)) AS element_type,
        regexp_replace(piece, '<[^>]*>', ' ', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&nbsp;', ' ').replace('&amp;', '&')
            .regexp_replace('[\t-\r ]+', ' ', 'g').trim(' ') AS content
    FROM (SELECT page_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split)
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place)::INT AS position, element_type, content
FROM elements WHERE place > 1 AND element_type <> '' AND content <> ''
