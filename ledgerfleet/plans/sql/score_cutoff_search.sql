-- Cutoff with the largest gap between bad and good shares at or above it.
WITH {loans}, {risk},
scored AS (SELECT bad, new_score FROM risk WHERE bad IS NOT NULL AND new_score IS NOT NULL),
totals AS (SELECT count(*) FILTER (WHERE bad = 1) AS b, count(*) FILTER (WHERE bad = 0) AS g FROM scored),
per_cut AS (
  SELECT c.cutoff,
         (SELECT count(*) FROM scored WHERE bad = 1 AND new_score >= c.cutoff) AS bad_above,
         (SELECT count(*) FROM scored WHERE bad = 0 AND new_score >= c.cutoff) AS good_above
  FROM (SELECT CAST(range AS INTEGER) AS cutoff FROM range(0, 1001)) c
)
SELECT cutoff, bad_above, good_above,
       CASE WHEN b > 0 AND g > 0 THEN bad_above / b - good_above / g END AS ks
FROM per_cut, totals
ORDER BY ks DESC NULLS LAST, cutoff LIMIT 1
