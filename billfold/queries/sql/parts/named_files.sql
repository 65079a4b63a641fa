-- Landed files with what their names say.
WITH named AS (
    SELECT *, nullif(split_part(path, '/', -1), '') AS file_name, string_split(file_name, '.')[-1] AS name_extension
    FROM volume_files
)
SELECT named.*, mime_type AS listed_type, CASE WHEN contains(ltrim(file_name, '.'), '.') THEN mime_type END AS name_type
FROM named LEFT JOIN mime_extensions ON extension = lower(name_extension)
