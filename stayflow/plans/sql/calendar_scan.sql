-- Each listing's calendar named exactly like its calendar_name (lowest position), its distinct
-- event rows and their sorted distinct summaries.
WITH chosen AS (
    SELECT l.listing_id, arg_min(c.id, c.list_pos) AS calendar_id
    FROM listings AS l
    JOIN calendars AS c ON c.listing_id = l.listing_id AND c.summary = l.calendar_name
    GROUP BY l.listing_id
),
ev AS (SELECT DISTINCT * FROM calendar_events),
counts AS (SELECT calendar_id, count(*) AS n_events FROM ev GROUP BY calendar_id),
sums AS (
    SELECT calendar_id, list_sort(list(DISTINCT summary) FILTER (WHERE summary IS NOT NULL)) AS summaries
    FROM ev
    GROUP BY calendar_id
)
SELECT
    l.listing_id,
    ch.calendar_id,
    coalesce(counts.n_events, 0) AS n_events,
    CASE WHEN ch.calendar_id IS NULL THEN NULL ELSE coalesce(sums.summaries, []) END AS summaries
FROM listings AS l
LEFT JOIN chosen AS ch ON ch.listing_id = l.listing_id
LEFT JOIN counts ON counts.calendar_id = ch.calendar_id
LEFT JOIN sums ON sums.calendar_id = ch.calendar_id
