-- Loans, bad rate and mean new and prior score per contract month.
WITH {loans}, {risk}
SELECT CASE WHEN regexp_full_match(contract_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN strftime(CAST(try_strptime(contract_date, '%d/%m/%Y') AS DATE), '%Y-%m') END AS contract_month,
       count(*) AS loan_count, avg(bad) AS bad_rate, avg(new_score) AS avg_new_score, avg(prior_score) AS avg_prior_score
FROM risk GROUP BY 1
