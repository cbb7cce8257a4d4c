-- Three busiest weeks per year.
WITH {trips},
weekly AS (SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL)
SELECT year, CAST(rank AS INTEGER) AS rank, week, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, week) AS rank FROM weekly)
WHERE rank <= 3
