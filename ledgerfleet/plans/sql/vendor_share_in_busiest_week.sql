-- Registered vendors' trips and share in their year's busiest week.
WITH {trips}, {registry},
weekly AS (SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL),
busiest AS (SELECT * FROM weekly QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, week) = 1)
SELECT t.year, t.week, t.vendor_id, count(*) AS trip_count, count(*) / any_value(b.trip_count) AS share
FROM trips t JOIN busiest b ON t.year = b.year AND t.week = b.week
WHERE t.vendor_id IN (SELECT vendor_id FROM registry)
GROUP BY ALL
