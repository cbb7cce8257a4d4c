-- Typed, enriched trips.
WITH {trips}, {registry}, {methods}
SELECT year, week, source_file, t.vendor_id, pickup_datetime, trip_distance, t.payment_type, pickup_date,
       r.vendor_id IS NOT NULL AS registered, r.vendor_name, m.payment_method
FROM trips t LEFT JOIN registry r ON t.vendor_id = r.vendor_id LEFT JOIN methods m ON t.payment_type = m.payment_type
