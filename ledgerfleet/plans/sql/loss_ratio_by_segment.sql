-- Loss ratio per normalised segment.
WITH {loans}, {risk}
SELECT segment, loan_count, bad_outstanding, total_due, bad_outstanding / nullif(total_due, 0) AS loss_ratio
FROM (
  SELECT lower(trim(segment, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS segment,
         count(*) AS loan_count,
         coalesce(sum(outstanding) FILTER (WHERE bad = 1), 0) AS bad_outstanding,
         sum(total_due) AS total_due
  FROM risk GROUP BY 1
)
