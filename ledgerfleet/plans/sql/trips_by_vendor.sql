-- Measured trips of every registered vendor in every year, zero-filled.
WITH {trips}, {registry}
SELECT y.year, r.vendor_id, count(t.trip_distance) AS trip_count
FROM (SELECT DISTINCT year FROM trips WHERE year IS NOT NULL) y CROSS JOIN registry r
LEFT JOIN trips t ON t.year = y.year AND t.vendor_id = r.vendor_id
GROUP BY ALL
