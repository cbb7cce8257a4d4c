-- The 100 trip lines that were sent most often.
WITH {feed_lines}
SELECT min(f.feed_offset) AS first_offset, count(*) AS sendings, count(DISTINCT channel) AS channels,
       min(f.arrived_at) AS first_arrived_at, max(f.arrived_at) AS last_arrived_at
FROM feed_lines l JOIN trip_feed f ON l.feed_offset = f.feed_offset WHERE kind = 'trip'
GROUP BY f.line HAVING count(*) > 1
ORDER BY sendings DESC, first_offset LIMIT 100
