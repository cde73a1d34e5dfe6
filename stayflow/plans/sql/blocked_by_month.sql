-- Live stored periods with both dates and end >= start, counted once per (listing, start, end),
-- totalled per listing and start month.
WITH flat AS (
    SELECT
        listing_id,
        archived,
        try_cast(regexp_extract(json_extract_string(properties, '$.start_date.date.start'),
                                '^(\d{4}-\d{2}-\d{2})($|[T ])', 1) AS DATE) AS start_date,
        try_cast(regexp_extract(json_extract_string(properties, '$.end_date.date.start'),
                                '^(\d{4}-\d{2}-\d{2})($|[T ])', 1) AS DATE) AS end_date
    FROM blocked_pages
),
periods AS (
    SELECT DISTINCT listing_id, start_date, end_date
    FROM flat
    WHERE NOT archived AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
)
SELECT
    listing_id,
    strftime(start_date, '%Y-%m') AS month,
    count(*) AS periods,
    CAST(sum(end_date - start_date) AS BIGINT) AS blocked_days
FROM periods
GROUP BY listing_id, strftime(start_date, '%Y-%m')
