-- Trips per cell of a grid that is cut in four until no cell holds more than 1000 trips.
WITH placed AS (
  SELECT CAST(floor((pickup_longitude + 180) * 1048576 / 360) AS BIGINT) AS x,
         CAST(floor((pickup_latitude + 90) * 1048576 / 180) AS BIGINT) AS y
  FROM trip_records
  WHERE pickup_longitude >= -180 AND pickup_longitude < 180 AND pickup_latitude >= -90 AND pickup_latitude < 90
    AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)
),
levels AS (SELECT CAST(unnest(range(0, 21)) AS INTEGER) AS level),
cells AS (
  SELECT level, x >> (20 - level) AS cell_x, y >> (20 - level) AS cell_y, count(*) AS trip_count
  FROM placed, levels GROUP BY ALL
)
SELECT c.level, c.cell_x, c.cell_y, c.cell_x * 360 / pow(2.0, c.level) - 180 AS west,
       c.cell_y * 180 / pow(2.0, c.level) - 90 AS south, c.trip_count
FROM cells c LEFT JOIN cells above
  ON above.level = c.level - 1 AND above.cell_x = c.cell_x >> 1 AND above.cell_y = c.cell_y >> 1
WHERE (c.level = 0 OR above.trip_count > 1000) AND (c.trip_count <= 1000 OR c.level = 20)
