-- Stretches of each feed channel between silences of more than two hours.
WITH marked AS (
  SELECT channel, arrived_at,
         coalesce(arrived_at - lag(arrived_at) OVER w > INTERVAL 2 HOUR, false) AS starts
  FROM trip_feed WINDOW w AS (PARTITION BY channel ORDER BY arrived_at)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY channel ORDER BY arrived_at) AS burst FROM marked
),
found AS (
  SELECT channel, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS line_count
  FROM numbered GROUP BY channel, burst
)
SELECT *, (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY channel ORDER BY started_at))) / 3600000000.0
          AS silent_hours
FROM found
