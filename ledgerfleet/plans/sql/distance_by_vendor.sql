-- Measured distance per registered vendor and year.
WITH {trips}, {registry}
SELECT year, vendor_id, sum(trip_distance) AS total_distance
FROM trips WHERE vendor_id IN (SELECT vendor_id FROM registry) AND trip_distance IS NOT NULL
GROUP BY ALL
