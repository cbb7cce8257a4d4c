-- The overall top registered vendor's trips in the earliest file year.
WITH {trips}, {registry},
overall AS (
  SELECT vendor_id FROM trips WHERE vendor_id IN (SELECT vendor_id FROM registry)
  GROUP BY vendor_id ORDER BY count(trip_distance) DESC, vendor_id LIMIT 1
)
SELECT year, week, source_file, vendor_id, pickup_datetime, trip_distance, payment_type
FROM trips
WHERE vendor_id = (SELECT vendor_id FROM overall) AND year = (SELECT min(year) FROM trips)
