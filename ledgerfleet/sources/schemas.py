"""Declared schemas of the raw inputs.

Declaring them skips Spark's inference pass (a full extra read of JSON and
CSV input) and keeps column types stable when a file holds odd values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Loan ledger: a leading row index, then every field as text.
LEDGER_NUMERIC_FIELDS = (
    "principal",
    "rate_pct",
    "term",
    "days_late",
    "total_due",
    "outstanding",
    "company_debt",
    "declared_revenue",
    "prior_score",
)
LEDGER_TEXT_FIELDS = ("segment", "state_code", "company_age_years", "contract_date")
LEDGER_FIELDS = LEDGER_NUMERIC_FIELDS + LEDGER_TEXT_FIELDS

LEDGER_SCHEMA = T.StructType(
    [T.StructField("row_index", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in LEDGER_FIELDS]
)

# Trip records as parsed from the yearly JSON Lines files, with the path of
# the file each line came from.
TRIP_FIELDS = (
    ("vendor_id", T.StringType()),
    ("pickup_datetime", T.StringType()),
    ("dropoff_datetime", T.StringType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("rate_code", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("fare_amount", T.DoubleType()),
    ("surcharge", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
)

TRIP_JSON_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

TRIP_RECORD_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), True)] + list(TRIP_JSON_SCHEMA.fields)
)

VENDOR_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        for name in (
            "vendor_id",
            "name",
            "address",
            "city",
            "state",
            "zip",
            "country",
            "contact",
            "current",
        )
    ]
)

PAYMENT_CODES_SCHEMA = T.StructType(
    [
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("payment_lookup", T.StringType(), True),
    ]
)

# The raw trip feed: one JSON text per line, in arrival order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType(), False),
        T.StructField("channel", T.IntegerType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
