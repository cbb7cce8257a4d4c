-- Rows, distinct rows and extra copies per source file.
SELECT source_file, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(*) - count(DISTINCT t) AS extra_copies
FROM trip_records t GROUP BY source_file
