SELECT path, length, sha256(content) AS content_hash FROM volume_files
