-- Per year: top vendor, busiest week and the vendor's trips in it.
WITH {trips}, {registry},
totals AS (SELECT year, vendor_id, count(trip_distance) AS n, sum(trip_distance) AS d FROM trips GROUP BY ALL),
grid AS (
  SELECT y.year, r.vendor_id, r.vendor_name, coalesce(t.n, 0) AS trip_count,
         CASE WHEN t.n > 0 THEN t.d END AS total_distance
  FROM (SELECT DISTINCT year FROM trips WHERE year IS NOT NULL) y CROSS JOIN registry r
  LEFT JOIN totals t ON t.year = y.year AND t.vendor_id = r.vendor_id
),
top AS (
  SELECT year, vendor_id, vendor_name FROM grid
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, total_distance DESC NULLS LAST,
                             vendor_name ASC NULLS LAST, vendor_id) = 1
),
weekly AS (SELECT year, week, count(*) AS trip_count FROM trips WHERE week IS NOT NULL GROUP BY ALL),
busiest AS (SELECT year, week FROM weekly QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, week) = 1)
SELECT b.year, t.vendor_id, t.vendor_name, b.week,
       (SELECT count(*) FROM trips x WHERE x.year = b.year AND x.week = b.week AND x.vendor_id = t.vendor_id) AS trip_count
FROM busiest b JOIN top t USING (year)
