-- Every trip row with file year, written pickup date and ISO week.
WITH {trips}
SELECT * FROM trips
