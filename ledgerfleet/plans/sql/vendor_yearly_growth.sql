-- Year-over-year change of registered vendors' measured trips.
WITH {trips}, {registry},
g AS (
  SELECT y.year, r.vendor_id, count(t.trip_distance) AS trip_count
  FROM (SELECT DISTINCT year FROM trips WHERE year IS NOT NULL) y CROSS JOIN registry r
  LEFT JOIN trips t ON t.year = y.year AND t.vendor_id = r.vendor_id
  GROUP BY ALL
)
SELECT c.year, c.vendor_id, c.trip_count, p.trip_count AS prev_trip_count,
       (c.trip_count - p.trip_count) / nullif(CAST(p.trip_count AS DOUBLE), 0) AS growth
FROM g c LEFT JOIN g p ON p.year = c.year - 1 AND p.vendor_id = c.vendor_id
