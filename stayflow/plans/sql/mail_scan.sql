-- Distinct messages carrying the 'reserved' label (case ignored, first by position) and UNREAD.
WITH label AS (
    SELECT arg_min(id, list_pos) AS label_id
    FROM mail_labels
    WHERE lower(name) = 'reserved'
)
SELECT DISTINCT m.id AS message_id, m.listing_id, m.seq, m.received_at
FROM mail_messages AS m, label
WHERE list_contains(m.labelIds, label.label_id)
  AND list_contains(m.labelIds, 'UNREAD')
