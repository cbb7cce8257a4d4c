-- Loans and bad rate per (new-score band, prior-score band).
WITH {loans}, {risk}
SELECT CAST(floor(new_score / 100.0) AS BIGINT) AS new_band, CAST(floor(prior_score / 100.0) AS BIGINT) AS prior_band,
       count(*) AS loan_count, avg(bad) AS bad_rate
FROM risk WHERE new_score IS NOT NULL AND prior_score IS NOT NULL GROUP BY 1, 2
