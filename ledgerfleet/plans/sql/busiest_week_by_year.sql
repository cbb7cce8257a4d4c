-- Week with the most trips per year; lowest week on ties.
WITH {trips},
weekly AS (SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL)
SELECT year, week, trip_count FROM weekly
QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, week) = 1
