-- Delinquent loans with their loss ratio rounded half to even.
WITH {loans}, {risk}
SELECT row_index, outstanding, total_due, loss_delinquent AS loss FROM risk WHERE days_late > 180
