-- Trips with another one that begins and ends nearby within ten minutes, per pickup month.
WITH once AS (SELECT DISTINCT * FROM trip_records WHERE {has_pickup_position} AND {has_dropoff_position}),
timed AS (
  SELECT row_number() OVER () AS id, {pickup_second} AS began, pickup_longitude AS x, pickup_latitude AS y,
         dropoff_longitude AS u, dropoff_latitude AS v
  FROM once
),
trips AS (SELECT * FROM timed WHERE began IS NOT NULL),
shared AS (
  SELECT DISTINCT a.id FROM trips a JOIN trips b
    ON b.began BETWEEN a.began - 600 AND a.began + 600 AND a.id <> b.id
   AND abs(a.x - b.x) <= 1 / 128.0 AND abs(a.y - b.y) <= 1 / 128.0
   AND abs(a.u - b.u) <= 1 / 128.0 AND abs(a.v - b.v) <= 1 / 128.0
)
SELECT strftime(make_timestamp(began * 1000000), '%Y-%m') AS pickup_month, count(*) AS trip_count,
       count(s.id) AS shareable_trips
FROM trips t LEFT JOIN shared s ON t.id = s.id GROUP BY 1
