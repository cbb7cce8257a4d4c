-- Averages of three loan columns under three weights, unrounded.
WITH {loans},
pairs AS (
  SELECT weight_column, value_column,
         CASE weight_column WHEN 'principal' THEN principal WHEN 'total_due' THEN total_due ELSE outstanding END AS w,
         CASE value_column WHEN 'rate_pct' THEN rate_pct WHEN 'term' THEN term ELSE days_late END AS v
  FROM loans,
       (SELECT unnest(['principal', 'total_due', 'outstanding']) AS weight_column),
       (SELECT unnest(['rate_pct', 'term', 'days_late']) AS value_column)
)
SELECT weight_column, value_column, coalesce(sum(w * v), 0) / nullif(sum(w), 0) AS weighted_avg
FROM pairs GROUP BY ALL
