-- Feed trips per pickup year and ISO week.
WITH {feed_lines}, {feed_trips}
SELECT year, week, count(*) AS trip_count FROM feed_trips WHERE week IS NOT NULL GROUP BY ALL
