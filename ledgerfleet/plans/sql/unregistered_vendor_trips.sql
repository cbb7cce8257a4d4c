-- Trips per year for codes missing from the registry.
WITH {trips}, {registry}
SELECT year, vendor_id, count(*) AS trip_count, count(trip_distance) AS measured_trips
FROM trips WHERE vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM registry)
GROUP BY ALL
