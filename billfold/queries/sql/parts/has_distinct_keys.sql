-- Whether the JSON value j exists and repeats no key in any object.
j IS NOT NULL AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(j))
