-- Combinations of traits that at least 5% of all bad payers have, and how much more common they are among them.
WITH {seasoned_loans}, {risk},
numbers AS (
  UNPIVOT (SELECT row_index, principal, rate_pct, term, company_debt, declared_revenue, prior_score,
                  age AS company_age_years
           FROM (SELECT *, company_age_years AS v, {number_v} AS age FROM risk))
  ON principal, rate_pct, term, company_debt, declared_revenue, prior_score, company_age_years
  INTO NAME trait VALUE value
),
cuts AS (SELECT trait, quantile_disc(value, [0.25, 0.5, 0.75]) AS q FROM numbers GROUP BY trait),
traits AS (
  SELECT row_index, trait, CAST(1 + len(list_filter(q, lambda c: c < value)) AS VARCHAR) AS trait_group
  FROM numbers JOIN cuts USING (trait)
  UNION ALL
  SELECT row_index, 'segment', lower(trim(segment, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) FROM risk
  UNION ALL
  SELECT row_index, 'state_code', state_code FROM risk
),
payers AS (
  SELECT r.row_index, any_value(bad) = 1 AS is_bad,
         list_sort(list(trait || '=' || trait_group) FILTER (trait_group IS NOT NULL)) AS parts
  FROM risk r LEFT JOIN traits t ON r.row_index = t.row_index WHERE bad IS NOT NULL GROUP BY r.row_index
),
masks AS (SELECT is_bad, parts, unnest(range(1, 1 << len(parts))) AS mask FROM payers),
chosen AS (SELECT is_bad, list_filter(parts, lambda part, i: (mask >> (i - 1)) & 1 = 1) AS picked FROM masks),
counted AS (
  SELECT array_to_string(picked, ' & ') AS combination, CAST(len(picked) AS INTEGER) AS trait_count,
         count(*) FILTER (is_bad) AS bad_count, count(*) FILTER (NOT is_bad) AS good_count
  FROM chosen WHERE len(picked) > 1 GROUP BY ALL
),
totals AS (SELECT count(*) FILTER (is_bad) AS all_bad, count(*) FILTER (NOT is_bad) AS all_good FROM payers)
SELECT counted.*, (bad_count / all_bad) / nullif(good_count / nullif(all_good, 0), 0) AS lift
FROM counted, totals WHERE bad_count > 0 AND bad_count / all_bad >= 0.05
