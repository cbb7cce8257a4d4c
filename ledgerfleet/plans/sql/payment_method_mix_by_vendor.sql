-- Payment method mix of each registered vendor per year.
WITH {trips}, {registry}, {methods},
mix AS (
  SELECT year, vendor_id, payment_method, count(*) AS trip_count
  FROM trips t LEFT JOIN methods m ON t.payment_type = m.payment_type
  WHERE vendor_id IN (SELECT vendor_id FROM registry)
  GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY year, vendor_id) AS share FROM mix
