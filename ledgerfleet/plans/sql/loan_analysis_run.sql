-- One-row portfolio summary.
WITH {loans}, {risk}
SELECT avg(principal) AS avg_ticket,
       round_even(coalesce(sum(principal * rate_pct), 0) / nullif(sum(principal), 0), 4) AS avg_rate_pct,
       round_even(coalesce(sum(principal * term), 0) / nullif(sum(principal), 0), 2) AS avg_term,
       count(*) FILTER (WHERE bad = 1) AS bad_loans,
       count(*) FILTER (WHERE bad = 0) AS good_loans,
       count(*) FILTER (WHERE days_late > 180 AND loss_delinquent = 1) AS delinquent_loss_1,
       count(*) FILTER (WHERE days_late > 180 AND loss_delinquent = 0) AS delinquent_loss_0,
       coalesce(sum(outstanding) FILTER (WHERE bad = 1), 0) / nullif(sum(total_due), 0) AS loss_ratio
FROM risk
