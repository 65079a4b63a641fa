SELECT content_hash, len(elements)::INT AS element_count, text FROM {{layouts}}
