-- Distinct weeks with trips per year.
WITH {trips}
SELECT DISTINCT year, week FROM trips WHERE week IS NOT NULL
