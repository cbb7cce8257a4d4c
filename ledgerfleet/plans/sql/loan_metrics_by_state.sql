-- Ticket, weighted rate and term, bad rate and loss ratio per region code.
WITH {loans}, {risk}
SELECT state_code, count(*) AS loan_count, avg(principal) AS avg_ticket,
       round_even(coalesce(sum(principal * rate_pct), 0) / nullif(sum(principal), 0), 4) AS avg_rate_pct,
       round_even(coalesce(sum(principal * term), 0) / nullif(sum(principal), 0), 2) AS avg_term,
       avg(bad) AS bad_rate,
       coalesce(sum(outstanding) FILTER (WHERE bad = 1), 0) / nullif(sum(total_due), 0) AS loss_ratio
FROM risk GROUP BY 1
