SELECT path, mime_type, extension FROM {{typed_files}}
