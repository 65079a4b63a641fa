SELECT path, mime_type FROM {{typed_files}} WHERE mime_type ^@ 'image/svg' AND octet_length(content) > 0
