-- Label id per lower-cased name: the id with the lowest list position.
SELECT lower(name) AS name_lower, arg_min(id, list_pos) AS label_id
FROM mail_labels
GROUP BY lower(name)
