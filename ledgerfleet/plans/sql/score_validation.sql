-- Loans, bad rate and loss ratio per 100-point band of the new and the prior score.
WITH {loans}, {risk},
scores AS (
  SELECT 'new_score' AS score_name, CAST(new_score AS DOUBLE) AS score, bad, outstanding, total_due FROM risk
  UNION ALL
  SELECT 'prior_score', prior_score, bad, outstanding, total_due FROM risk
)
SELECT score_name, CAST(floor(score / 100.0) AS BIGINT) AS band, count(*) AS loan_count, avg(bad) AS bad_rate,
       coalesce(sum(outstanding) FILTER (WHERE bad = 1), 0) / nullif(sum(total_due), 0) AS loss_ratio
FROM scores WHERE score IS NOT NULL GROUP BY 1, 2
