-- Typed loans: blank lines dropped, numbers parsed, missing text as NULL.
WITH {loans}
SELECT * FROM loans
