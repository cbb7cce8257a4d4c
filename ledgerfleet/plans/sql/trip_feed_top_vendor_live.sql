-- Top registered vendor of each pickup year in the feed.
WITH {feed_lines}, {feed_trips}, {registry},
cand AS (
  SELECT year, t.vendor_id, r.vendor_name, count(trip_distance) AS trip_count, sum(trip_distance) AS total_distance
  FROM feed_trips t JOIN registry r ON t.vendor_id = r.vendor_id
  WHERE year IS NOT NULL AND trip_distance IS NOT NULL GROUP BY ALL
)
SELECT * FROM cand
QUALIFY row_number() OVER (PARTITION BY year ORDER BY trip_count DESC, total_distance DESC NULLS LAST,
                           vendor_name ASC NULLS LAST, vendor_id) = 1
