SELECT content_hash, page_no,
    CASE WHEN lines IS NOT NULL THEN coalesce(array_to_string(lines, chr(10)), '') END AS cleaned,
    len(lines)::INT AS line_count
FROM (SELECT DISTINCT content_hash, page_no, {{cleaned_lines}} AS lines FROM page_texts)
