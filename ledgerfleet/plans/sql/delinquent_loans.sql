-- Loans strictly more than 180 days late, untruncated.
WITH {loans}
SELECT * FROM loans WHERE days_late > 180
