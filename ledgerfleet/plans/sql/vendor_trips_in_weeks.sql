-- The overall top registered vendor's trips in each year's busiest week.
WITH {trips}, {registry},
overall AS (
  SELECT vendor_id FROM trips WHERE vendor_id IN (SELECT vendor_id FROM registry)
  GROUP BY vendor_id ORDER BY count(trip_distance) DESC, vendor_id LIMIT 1
),
weekly AS (SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL),
busiest AS (SELECT * FROM weekly QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, week) = 1)
SELECT b.year, b.week,
       (SELECT count(*) FROM trips t WHERE t.year = b.year AND t.week = b.week AND t.vendor_id = (SELECT vendor_id FROM overall)) AS trip_count
FROM busiest b
