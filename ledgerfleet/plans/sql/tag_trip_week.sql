-- Every trip with its file year and ISO week.
WITH {trips}
SELECT source_file, year, pickup_datetime, week FROM trips
