-- What each registered vendor took in per year and payment method, each trip once.
WITH {trips}, {registry}, {methods},
once AS (SELECT DISTINCT * FROM trips WHERE vendor_id IN (SELECT vendor_id FROM registry))
SELECT year, t.vendor_id, vendor_name, payment_method, count(*) AS trip_count,
       sum(fare_amount) AS fares, sum(surcharge) AS surcharges, sum(tip_amount) AS tips,
       sum(tolls_amount) AS tolls, sum(total_amount) AS total
FROM once t JOIN registry r ON t.vendor_id = r.vendor_id LEFT JOIN methods m ON t.payment_type = m.payment_type
GROUP BY ALL
