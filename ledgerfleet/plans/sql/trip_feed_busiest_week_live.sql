-- Busiest pickup week of each year in the feed.
WITH {feed_lines}, {feed_trips},
weekly AS (SELECT year, week, count(*) AS trip_count FROM feed_trips WHERE week IS NOT NULL GROUP BY ALL)
SELECT * FROM weekly QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, week) = 1
