-- Distinct events whose summary (null read as '') does not contain space-hyphen-space.
SELECT id, calendar_id, listing_id, summary
FROM (SELECT DISTINCT * FROM calendar_events)
WHERE NOT contains(coalesce(summary, ''), ' - ')
