SELECT path, name_type, mime_type AS content_type, name_extension, extension AS true_extension
FROM {{typed_files}}
WHERE octet_length(content) > 0
    AND mime_type IS DISTINCT FROM name_type
    AND mime_type <> 'application/octet-stream'
    AND NOT (mime_type = 'text/plain' AND coalesce(name_type, '') ^@ 'text/')
