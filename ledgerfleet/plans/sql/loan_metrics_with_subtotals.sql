-- Loan metrics for every subset of segment, state and contract month.
WITH {loans}, {risk},
keyed AS (
  SELECT * EXCLUDE (segment), lower(trim(segment, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS segment,
         CASE WHEN regexp_full_match(contract_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN strftime(CAST(try_strptime(contract_date, '%d/%m/%Y') AS DATE), '%Y-%m') END AS contract_month
  FROM risk
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(segment) = 0 THEN 'segment' END,
                                 CASE WHEN grouping(state_code) = 0 THEN 'state_code' END,
                                 CASE WHEN grouping(contract_month) = 0 THEN 'contract_month' END), ''), 'total') AS grouped_by,
       segment, state_code, contract_month, count(*) AS loan_count, avg(principal) AS avg_ticket,
       round_even(coalesce(sum(principal * rate_pct), 0) / nullif(sum(principal), 0), 4) AS avg_rate_pct,
       round_even(coalesce(sum(principal * term), 0) / nullif(sum(principal), 0), 2) AS avg_term,
       avg(bad) AS bad_rate,
       coalesce(sum(outstanding) FILTER (WHERE bad = 1), 0) / nullif(sum(total_due), 0) AS loss_ratio
FROM keyed GROUP BY CUBE (segment, state_code, contract_month)
