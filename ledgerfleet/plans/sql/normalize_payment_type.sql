-- Every trip with its payment method by exact code.
WITH {trips}, {methods}
SELECT year, week, source_file, vendor_id, pickup_datetime, trip_distance, t.payment_type, payment_method
FROM trips t LEFT JOIN methods m ON t.payment_type = m.payment_type
