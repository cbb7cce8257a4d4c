-- The 100 commonest routes of each year between squares of 1/128 degree.
WITH {trips},
once AS (SELECT DISTINCT * FROM trips WHERE {has_pickup_position} AND {has_dropoff_position}),
routes AS (
  SELECT year, CAST(floor(pickup_longitude * 128) AS BIGINT) AS from_x, CAST(floor(pickup_latitude * 128) AS BIGINT) AS from_y,
         CAST(floor(dropoff_longitude * 128) AS BIGINT) AS to_x, CAST(floor(dropoff_latitude * 128) AS BIGINT) AS to_y,
         count(*) AS trip_count, sum(total_amount) AS total
  FROM once GROUP BY ALL
)
SELECT year, CAST(row_number() OVER w AS INTEGER) AS route_rank, * EXCLUDE (year) FROM routes
WINDOW w AS (PARTITION BY year ORDER BY trip_count DESC, from_x, from_y, to_x, to_y)
QUALIFY row_number() OVER w <= 100
