-- One text per document of page_texts.
SELECT content_hash,
    coalesce(string_agg(nullif(text, ''), chr(10) ORDER BY page_no), '') AS text,
    count(*) AS page_count,
    count(nullif(text, '')) AS text_pages,
    greatest(max(page_no), 0) - count(*) FILTER (page_no >= 1) AS missing_pages
FROM (SELECT DISTINCT * FROM page_texts)
GROUP BY content_hash
