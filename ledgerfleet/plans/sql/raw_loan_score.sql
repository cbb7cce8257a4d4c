-- Unclamped weighted score.
WITH {loans}, {risk}
SELECT row_index, days_late, company_debt, loss, raw_score FROM risk
