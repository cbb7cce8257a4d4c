-- The six decimal-comma columns parsed, for every ledger row.
WITH parsed AS ({loans_all})
SELECT row_index, principal, rate_pct, term, total_due, outstanding, days_late FROM parsed
