-- Raw trip rows with no NULL field.
SELECT * FROM trip_records WHERE (
  source_file IS NOT NULL AND vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND pickup_longitude IS NOT NULL
  AND pickup_latitude IS NOT NULL AND rate_code IS NOT NULL AND store_and_fwd_flag IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND payment_type IS NOT NULL
  AND fare_amount IS NOT NULL AND surcharge IS NOT NULL AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
  AND total_amount IS NOT NULL)
