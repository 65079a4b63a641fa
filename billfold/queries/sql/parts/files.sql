-- Landed files with their hash, their place and their rank among the copies of their content.
SELECT *, sha256(content) AS content_hash,
    CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '' END AS folder,
    strftime(make_timestamp(epoch_us(modification_time)), '%Y-%m') AS month,
    row_number() OVER (PARTITION BY content ORDER BY modification_time, path) AS copy_no
FROM volume_files
