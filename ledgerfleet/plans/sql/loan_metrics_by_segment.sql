-- Ticket, weighted rate and term, and bad rate per normalised segment.
WITH {loans}, {risk}
SELECT lower(trim(segment, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS segment,
       count(*) AS loan_count, avg(principal) AS avg_ticket,
       round_even(coalesce(sum(principal * rate_pct), 0) / nullif(sum(principal), 0), 4) AS avg_rate_pct,
       round_even(coalesce(sum(principal * term), 0) / nullif(sum(principal), 0), 2) AS avg_term,
       avg(bad) AS bad_rate
FROM risk GROUP BY 1
