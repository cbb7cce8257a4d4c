-- All trips, measured trips and distance per file year.
WITH {trips}
SELECT year, count(*) AS trip_count, count(trip_distance) AS measured_trips, sum(trip_distance) AS total_distance
FROM trips GROUP BY year
