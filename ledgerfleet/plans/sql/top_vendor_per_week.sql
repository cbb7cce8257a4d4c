-- Leading registered vendor of each week.
WITH {trips}, {registry},
cells AS (
  SELECT year, week, vendor_id, count(trip_distance) AS trip_count, sum(trip_distance) AS total_distance
  FROM trips WHERE week IS NOT NULL AND trip_distance IS NOT NULL GROUP BY ALL
)
SELECT c.year, c.week, c.vendor_id, r.vendor_name, c.trip_count
FROM cells c JOIN registry r USING (vendor_id)
QUALIFY row_number() OVER (PARTITION BY c.year, c.week ORDER BY c.trip_count DESC, c.total_distance DESC NULLS LAST,
                           r.vendor_name ASC NULLS LAST, c.vendor_id) = 1
