-- The most trips that each registered vendor had under way at a pickup of each day, and when first.
WITH once AS (SELECT DISTINCT * FROM trip_records WHERE vendor_id IN (SELECT vendor_id FROM vendor_registry)),
timed AS (SELECT vendor_id, {pickup_second} AS began, {dropoff_second} AS ended FROM once),
moved AS (SELECT * FROM timed WHERE ended > began),
moments AS (SELECT DISTINCT vendor_id, began AS moment FROM moved),
counted AS (
  SELECT m.vendor_id, moment, count(*) AS under_way
  FROM moments m JOIN moved t ON m.vendor_id = t.vendor_id AND began <= moment AND ended > moment GROUP BY ALL
)
SELECT vendor_id, CAST(make_timestamp(moment * 1000000) AS DATE) AS pickup_date, under_way AS peak_trips,
       strftime(make_timestamp(moment * 1000000), '%Y-%m-%d %H:%M:%S') AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_date ORDER BY under_way DESC, moment) = 1
