-- Running total of trips through each year's weeks.
WITH {trips},
weekly AS (SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL)
SELECT year, week, trip_count, CAST(sum(trip_count) OVER (PARTITION BY year ORDER BY week) AS BIGINT) AS cumulative_trips
FROM weekly
