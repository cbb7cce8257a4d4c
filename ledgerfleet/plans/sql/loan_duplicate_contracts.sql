-- Contracts filed more than once: groups of equal non-blank rows.
WITH {loans}
SELECT min(row_index) AS first_row_index, count(*) AS copies, list(row_index ORDER BY row_index) AS row_indexes
FROM (SELECT l.* FROM loan_ledger l SEMI JOIN loans USING (row_index))
GROUP BY principal, rate_pct, term, days_late, total_due, outstanding, company_debt, declared_revenue,
         prior_score, segment, state_code, company_age_years, contract_date
HAVING count(*) >= 2
