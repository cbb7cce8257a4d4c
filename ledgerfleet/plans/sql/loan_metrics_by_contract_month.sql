-- Monthly origination series by contract month.
WITH {loans}, {risk}
SELECT CASE WHEN regexp_full_match(contract_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN strftime(CAST(try_strptime(contract_date, '%d/%m/%Y') AS DATE), '%Y-%m') END AS contract_month,
       count(*) AS loan_count, avg(principal) AS avg_ticket,
       round_even(coalesce(sum(principal * rate_pct), 0) / nullif(sum(principal), 0), 4) AS avg_rate_pct,
       round_even(coalesce(sum(principal * term), 0) / nullif(sum(principal), 0), 2) AS avg_term,
       avg(bad) AS bad_rate
FROM risk GROUP BY 1
