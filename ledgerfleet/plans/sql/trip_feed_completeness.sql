-- How late each month's trips reach either feed, each trip at its earliest arrival.
WITH first_feed AS (WITH {feed_lines}, {feed_trips} SELECT * FROM feed_trips),
second_feed AS (WITH {feed_file_lines}, {feed_trips} SELECT * FROM feed_trips),
trips AS (
  SELECT pickup_date, date_diff('day', pickup_date, CAST(min(arrived_at) AT TIME ZONE 'UTC' AS DATE)) AS lag
  FROM (SELECT * FROM first_feed UNION ALL SELECT * FROM second_feed)
  WHERE pickup_date IS NOT NULL
  GROUP BY pickup_date, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, payment_type,
           fare_amount, tip_amount, total_amount
)
SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       count(*) FILTER (lag <= 1) AS within_1_day, count(*) FILTER (lag <= 7) AS within_7_days,
       count(*) FILTER (lag <= 30) AS within_30_days,
       CAST(greatest(quantile_disc(lag, 0.99), 0) AS INTEGER) AS final_after_days
FROM trips GROUP BY 1
