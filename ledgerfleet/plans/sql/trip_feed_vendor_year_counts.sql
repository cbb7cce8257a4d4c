-- Feed trips per pickup year and vendor code.
WITH {feed_lines}, {feed_trips}
SELECT year, vendor_id, count(*) AS trip_count, count(trip_distance) AS measured_trips, sum(trip_distance) AS total_distance
FROM feed_trips WHERE year IS NOT NULL GROUP BY ALL
