SELECT path, f.content_hash,
    CASE WHEN content IS NOT NULL THEN arg_min(path, copy_no) OVER (PARTITION BY f.content_hash) END AS kept_path,
    content IS NOT NULL AND copy_no > 1 AS is_copy, endpoint, number AS invoice_number, seller AS seller_name, total
FROM {{files}} f LEFT JOIN {{typed_replies}} r ON r.content_hash = f.content_hash AND request_id IS NULL
