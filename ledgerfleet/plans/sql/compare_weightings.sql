-- Scores under the first and the final weight sets.
WITH {loans}, {risk}
SELECT row_index,
  CASE WHEN bad IS NULL OR loss IS NULL THEN NULL WHEN company_debt IS NULL THEN 0
       ELSE CAST(trunc(least(1000.0, greatest(0.0, 0.55 * days_late + 0.33 * company_debt + 0.12 * loss))) AS INTEGER) END AS score_initial,
  new_score AS score_final
FROM risk
