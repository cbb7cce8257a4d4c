-- Bad and good counts before and after reclassifying zero-loss bad payers.
WITH {loans}, {risk}
SELECT count(*) FILTER (WHERE bad = 1) AS bad_before,
       count(*) FILTER (WHERE bad = 0) AS good_before,
       count(*) FILTER (WHERE bad = 1 AND (loss IS NULL OR loss <> 0)) AS bad_after,
       count(*) FILTER (WHERE bad = 0 OR (bad = 1 AND loss = 0)) AS good_after
FROM risk
