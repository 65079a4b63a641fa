-- Layout replies with their tree, its elements and their text.
WITH readable AS (SELECT *, CASE WHEN json_valid(parsed) THEN parsed::JSON END AS j FROM parser_replies),
trees AS (SELECT content_hash, replied_at, parsed, CASE WHEN {{has_distinct_keys}} THEN j END AS tree FROM readable),
listed AS (
    SELECT *,
        CASE WHEN json_type(tree, '$.document.elements') = 'ARRAY' THEN tree -> '$.document.elements[*]' END AS elements
    FROM trees
)
SELECT *,
    CASE WHEN elements IS NOT NULL THEN
        coalesce(array_to_string(list_transform(elements, lambda e: e ->> '$.content'), chr(10)), '')
    END AS text
FROM listed
