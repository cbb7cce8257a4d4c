-- Bad flag: whole days late above 180.
WITH {loans}, {risk}
SELECT row_index, days_late, bad FROM risk
