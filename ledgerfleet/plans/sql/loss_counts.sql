-- Delinquent loans per loss value.
WITH {loans}, {risk}
SELECT loss_delinquent AS loss, count(*) AS loan_count FROM risk WHERE days_late > 180 GROUP BY 1
