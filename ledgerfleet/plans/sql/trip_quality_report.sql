-- Data-quality counts per file year.
WITH {trips}, {registry}, {methods},
distinct_rows AS (SELECT year, count(*) AS n FROM (SELECT DISTINCT * FROM trips) GROUP BY year)
SELECT t.year, count(*) AS rows, count(*) - any_value(d.n) AS extra_copies,
       count(*) FILTER (WHERE t.vendor_id IS NULL) AS null_vendor,
       count(*) FILTER (WHERE t.vendor_id IS NOT NULL AND r.vendor_id IS NULL) AS unregistered_vendor,
       count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance,
       count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
       count(*) FILTER (WHERE week IS NULL) AS no_week,
       count(*) FILTER (WHERE pickup_date IS NOT NULL AND year(pickup_date) <> t.year) AS late_filed,
       count(*) FILTER (WHERE m.payment_method IS NULL) AS unmatched_payment
FROM trips t LEFT JOIN registry r ON t.vendor_id = r.vendor_id
LEFT JOIN methods m ON t.payment_type = m.payment_type
LEFT JOIN distinct_rows d ON d.year IS NOT DISTINCT FROM t.year
GROUP BY t.year
