-- The stripped, non-empty lines of the column text.
list_filter(
    list_transform(
        regexp_split_to_array(text, '[\x0a-\x0d\x1c-\x1e\x{85}\x{2028}\x{2029}]'),
        lambda line: regexp_replace(line, '^[\t\x1f\p{Zs}]+|[\t\x1f\p{Zs}]+$', '', 'g')
    ),
    lambda line: line <> ''
)
