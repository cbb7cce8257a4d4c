-- Each trip of the delivered feed files with the same vendor's nearest trip in the yearly files.
WITH {feed_file_lines}, {feed_trips},
sent AS (SELECT feed_offset AS line_id, vendor_id, {pickup_second} AS at FROM feed_trips),
filed AS (SELECT vendor_id, {pickup_second} AS at, trip_distance, total_amount FROM trip_records)
SELECT line_id, s.vendor_id, f.at - s.at AS gap_seconds, trip_distance AS file_distance, total_amount AS file_total
FROM sent s JOIN filed f ON s.vendor_id = f.vendor_id AND f.at BETWEEN s.at - 300 AND s.at + 300
QUALIFY row_number() OVER (
  PARTITION BY line_id ORDER BY abs(f.at - s.at), f.at, trip_distance NULLS LAST, total_amount NULLS LAST) = 1
