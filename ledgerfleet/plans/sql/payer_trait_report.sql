-- Share of each trait among bad and other payers, and the lift between them.
WITH {loans}, {risk},
numbers AS (
  UNPIVOT (SELECT row_index, principal, rate_pct, term, company_debt, declared_revenue, prior_score,
                  age AS company_age_years
           FROM (SELECT *, company_age_years AS v, {number_v} AS age FROM risk))
  ON principal, rate_pct, term, company_debt, declared_revenue, prior_score, company_age_years
  INTO NAME trait VALUE value
),
cuts AS (SELECT trait, quantile_disc(value, [0.25, 0.5, 0.75]) AS q FROM numbers GROUP BY trait),
groups AS (
  SELECT row_index, trait, CAST(1 + len(list_filter(q, lambda c: c < value)) AS VARCHAR) AS trait_group
  FROM numbers JOIN cuts USING (trait)
),
traits AS (
  SELECT r.row_index, c.trait, g.trait_group FROM risk r CROSS JOIN cuts c
  LEFT JOIN groups g ON g.row_index = r.row_index AND g.trait = c.trait
  UNION ALL
  SELECT row_index, 'segment', lower(trim(segment, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) FROM risk
  UNION ALL
  SELECT row_index, 'state_code', state_code FROM risk
),
labels AS (
  SELECT row_index, 'bad' AS label, bad = 1 AS is_bad FROM risk
  UNION ALL
  SELECT row_index, 'loss', loss >= 1 FROM risk
),
counts AS (
  SELECT label, trait, trait_group, count(*) FILTER (is_bad) AS bad_count, count(*) FILTER (NOT is_bad) AS good_count
  FROM traits JOIN labels USING (row_index) WHERE is_bad IS NOT NULL GROUP BY ALL
)
SELECT *, bad_share / nullif(good_share, 0) AS lift FROM (
  SELECT *, bad_count / nullif(sum(bad_count) OVER w, 0) AS bad_share,
         good_count / nullif(sum(good_count) OVER w, 0) AS good_share
  FROM counts WINDOW w AS (PARTITION BY label, trait)
)
