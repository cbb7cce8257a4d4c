-- Trips, measured trips and distance per year, vendor code and week.
WITH {trips}
SELECT year, vendor_id, week, count(*) AS trip_count, count(trip_distance) AS measured_trips,
       sum(trip_distance) AS total_distance
FROM trips GROUP BY ALL
