-- Raw ledger rows that are not blank, exactly as stored.
WITH {loans}
SELECT l.* FROM loan_ledger l SEMI JOIN loans USING (row_index)
