-- Real code-to-method rows of the payment lookup.
WITH {methods}
SELECT * FROM methods
