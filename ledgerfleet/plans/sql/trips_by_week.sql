-- Trips per ISO week within each file year.
WITH {trips}
SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL
