-- Landed files with the type that their bytes show. opening has every byte above 127 replaced.
WITH opened AS (
    SELECT *, hex(content) AS digits, try(decode(content)) AS text,
        lower(decode(unhex(array_to_string(list_transform(
            regexp_extract_all(regexp_replace(digits[:1024], '^(EFBBBF)?(0[9A-D]|20)*', ''), '..'),
            lambda byte: CASE WHEN byte < '80' THEN byte ELSE '3F' END
        ), '')))) AS opening,
        CASE WHEN json_valid(text) THEN text::JSON END AS j
    FROM {{named_files}}
),
typed AS (
    SELECT *, CASE
        WHEN coalesce(digits, '') = '' THEN [name_type, name_extension]
        WHEN digits ^@ hex('%PDF') THEN ['application/pdf', 'pdf']
        WHEN digits ^@ hex('GIF8') THEN ['image/gif', 'gif']
        WHEN digits ^@ hex('PAR1') THEN ['application/vnd.apache.parquet', 'parquet']
        WHEN digits ^@ '89504E470D0A1A0A' THEN ['image/png', 'png']
        WHEN digits ^@ 'FFD8FF' THEN ['image/jpeg', 'jpg']
        WHEN digits ^@ '1F8B' THEN ['application/gzip', 'gz']
        WHEN digits ^@ '504B0304' AND lower(name_extension) IN ('docx', 'xlsx', 'pptx')
            THEN [listed_type, lower(name_extension)]
        WHEN digits ^@ '504B0304' THEN ['application/zip', 'zip']
        WHEN opening ^@ '<!doctype html' OR opening ^@ '<html' THEN ['text/html', 'html']
        WHEN contains(opening, '<svg') THEN ['image/svg+xml', 'svg']
        WHEN opening ^@ '<?xml' THEN ['text/xml', 'xml']
        WHEN json_type(j) IN ('OBJECT', 'ARRAY') AND {{has_distinct_keys}} THEN ['application/json', 'json']
        WHEN NOT contains(text, chr(0)) THEN ['text/plain', 'txt']
        ELSE ['application/octet-stream', name_extension]
    END AS found
    FROM opened
)
SELECT path, content, name_type, name_extension, found[1] AS mime_type, found[2] AS extension FROM typed
