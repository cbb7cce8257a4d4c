-- Trips with a distance.
WITH {trips}
SELECT year, week, source_file, vendor_id, pickup_datetime, trip_distance, payment_type FROM trips
WHERE trip_distance IS NOT NULL
