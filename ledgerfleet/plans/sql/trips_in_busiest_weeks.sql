-- Every trip of its year's busiest week.
WITH {trips},
weekly AS (SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL),
busiest AS (SELECT * FROM weekly QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, week) = 1)
SELECT t.year, t.week, source_file, vendor_id, pickup_datetime, trip_distance, payment_type
FROM trips t SEMI JOIN busiest b ON t.year = b.year AND t.week = b.week
