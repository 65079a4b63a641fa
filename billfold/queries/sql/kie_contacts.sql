SELECT content_hash,
    regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}') AS emails,
    regexp_extract_all(text, '\b[0-9]{1,3}([.][0-9]{1,3}){3}\b') AS ip_addresses
FROM (SELECT DISTINCT sha256(content) AS content_hash, try(decode(content)) AS text FROM volume_files)
WHERE NOT contains(text, chr(0)) AND NOT starts_with(text, '%PDF') AND len(emails) + len(ip_addresses) > 0
