-- Loss flag of every loan.
WITH {loans}, {risk}
SELECT row_index, days_late, loss FROM risk
