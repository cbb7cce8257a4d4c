-- Registered trips with the vendor name.
WITH {trips}, {registry}
SELECT year, week, source_file, t.vendor_id, pickup_datetime, trip_distance, payment_type, vendor_name
FROM trips t JOIN registry r ON t.vendor_id = r.vendor_id
