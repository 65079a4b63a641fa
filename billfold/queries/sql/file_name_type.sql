SELECT path, file_name, name_extension AS extension, name_type AS mime_type FROM {{named_files}}
