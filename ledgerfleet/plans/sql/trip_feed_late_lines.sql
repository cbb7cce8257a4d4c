-- Feed trips that arrived more than 24 hours after their pickup instant.
WITH {feed_lines}, {feed_trips},
timed AS (
  SELECT feed_offset, arrived_at,
    CASE WHEN regexp_full_match(pickup_datetime,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(pickup_datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN pickup_datetime
                            ELSE pickup_datetime || 'Z' END AS TIMESTAMPTZ) END AS pickup_at
  FROM feed_trips
)
SELECT feed_offset, arrived_at, pickup_at, (epoch_us(arrived_at) - epoch_us(pickup_at)) / 3600000000.0 AS lag_hours
FROM timed
WHERE pickup_at IS NOT NULL AND (epoch_us(arrived_at) - epoch_us(pickup_at)) / 3600000000.0 > 24
