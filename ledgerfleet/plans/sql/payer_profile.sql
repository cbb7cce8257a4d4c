-- Count and feature means per bad-flag class.
WITH {loans}, {risk}
SELECT bad AS label, count(*) AS loan_count, avg(principal) AS avg_principal, avg(rate_pct) AS avg_rate_pct,
       avg(term) AS avg_term, avg(days_late) AS avg_days_late, avg(company_debt) AS avg_company_debt,
       avg(declared_revenue) AS avg_declared_revenue, avg(prior_score) AS avg_prior_score
FROM risk GROUP BY 1
