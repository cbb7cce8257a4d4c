-- Trips filed in a year other than their pickup date's.
WITH {trips}
SELECT year, week, source_file, vendor_id, pickup_datetime, trip_distance, payment_type,
       CAST(year(pickup_date) AS INTEGER) AS pickup_year
FROM trips WHERE pickup_date IS NOT NULL AND year(pickup_date) <> year
