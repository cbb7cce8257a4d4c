-- Raw term of every non-blank ledger row.
WITH {loans}
SELECT l.row_index, l.term FROM loan_ledger l SEMI JOIN loans USING (row_index)
