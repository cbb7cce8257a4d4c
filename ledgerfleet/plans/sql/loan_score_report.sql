-- Per-loan score report.
WITH {loans}, {risk}
SELECT row_index, declared_revenue, company_debt, days_late, prior_score, bad, loss, new_score FROM risk
