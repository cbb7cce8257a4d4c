-- Status of every feed line.
WITH {feed_lines}
SELECT feed_offset, arrived_at, status, line_length FROM feed_lines
