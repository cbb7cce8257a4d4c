-- Every registered vendor ranked within each year present.
WITH {trips}, {registry},
totals AS (
  SELECT year, vendor_id, count(trip_distance) AS n, sum(trip_distance) AS d FROM trips GROUP BY ALL
),
grid AS (
  SELECT y.year, r.vendor_id, r.vendor_name, coalesce(t.n, 0) AS trip_count,
         CASE WHEN t.n > 0 THEN t.d END AS total_distance
  FROM (SELECT DISTINCT year FROM trips WHERE year IS NOT NULL) y CROSS JOIN registry r
  LEFT JOIN totals t ON t.year = y.year AND t.vendor_id = r.vendor_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, total_distance DESC NULLS LAST,
                                  vendor_name ASC NULLS LAST, vendor_id) AS INTEGER) AS rank
FROM grid
