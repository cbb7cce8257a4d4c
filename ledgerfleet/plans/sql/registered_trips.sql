-- Trips of registered vendors.
WITH {trips}, {registry}
SELECT year, week, source_file, vendor_id, pickup_datetime, trip_distance, payment_type
FROM trips WHERE vendor_id IN (SELECT vendor_id FROM registry)
