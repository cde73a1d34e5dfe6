-- Unread messages carrying the 'reserved' label, with every UNREAD removed from their labels.
WITH label AS (
    SELECT arg_min(id, list_pos) AS label_id
    FROM mail_labels
    WHERE lower(name) = 'reserved'
)
SELECT DISTINCT
    m.id AS message_id,
    list_filter(m.labelIds, lambda x: x IS DISTINCT FROM 'UNREAD') AS labelIds
FROM mail_messages AS m, label
WHERE list_contains(m.labelIds, label.label_id)
  AND list_contains(m.labelIds, 'UNREAD')
