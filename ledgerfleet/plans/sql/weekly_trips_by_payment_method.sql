-- Weekly trips split by payment method.
WITH {trips}, {methods}
SELECT year, week, payment_method, count(*) AS trip_count
FROM trips t LEFT JOIN methods m ON t.payment_type = m.payment_type
WHERE week IS NOT NULL GROUP BY ALL
