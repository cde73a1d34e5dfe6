-- Booking events (summary ending in ' - ' and a 10-character ASCII code) whose code is on no
-- live booking page of the listing.
WITH booking_events AS (
    SELECT DISTINCT listing_id, id AS event_id,
           regexp_extract(summary, ' - ([A-Za-z0-9]{10})$', 1) AS confirmation_code
    FROM calendar_events
    WHERE id IS NOT NULL AND regexp_matches(summary, ' - ([A-Za-z0-9]{10})$')
),
live AS (
    SELECT DISTINCT listing_id,
        coalesce(
            array_to_string(list_transform(
                CAST(json_extract(properties, '$."Confirmation Code".rich_text') AS JSON[]),
                lambda f: coalesce(f ->> 'plain_text', (f -> 'text') ->> 'content')), ''),
            array_to_string(list_transform(
                CAST(json_extract(properties, '$."Confirmation Code".title') AS JSON[]),
                lambda f: coalesce(f ->> 'plain_text', (f -> 'text') ->> 'content')), '')
        ) AS confirmation_code
    FROM booking_pages
    WHERE NOT archived
)
SELECT e.listing_id, e.event_id, e.confirmation_code
FROM booking_events AS e
WHERE NOT EXISTS (
    SELECT 1 FROM live AS p
    WHERE p.listing_id = e.listing_id AND p.confirmation_code = e.confirmation_code
)
