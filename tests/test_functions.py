"""Column expressions: decimal parsing, missing tokens, written dates and instants."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ledgerfleet.functions import file_year, is_missing, iso_week, parse_decimal, written_date, written_timestamp_utc


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_decimal_accepts_plain_numbers_with_comma_or_dot(spark):
    values = ["3,25", "7,5", "181.5", "5", " 12,0 ", "-4,5", "+1e3", ".5", "5.", "2750,4031"]
    assert _one_column(spark, values, parse_decimal) == [3.25, 7.5, 181.5, 5.0, 12.0, -4.5, 1000.0, 0.5, 5.0, 2750.4031]


def test_parse_decimal_rejects_junk_and_never_gives_nan_or_infinity(spark):
    values = ["1.234,5", "abc", " ", "-", "", None, "NA", "NaN", "nan", "inf", "Infinity", "1e999", "1,2,3", "n/a"]
    assert _one_column(spark, values, parse_decimal) == [None] * len(values)


def test_missing_tokens_are_exact(spark):
    values = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "#N/A", "<NA>", None, " ", "na", "-", "0"]
    expected = [True] * 11 + [False] * 4
    assert _one_column(spark, values, is_missing) == expected


def test_written_date_reads_the_leading_date_only(spark):
    values = [
        "2019-05-04T23:30:00-05:00",
        "2019-5-4 10:00",
        "2019-12-31",
        "31/12/2019 23:59",
        "N/A",
        "2019-13-01T00:00:00",
        "2019-02-30",
        "2019-05-04x",
        "2019-05",
        None,
    ]
    d = datetime.date
    expected = [d(2019, 5, 4), d(2019, 5, 4), d(2019, 12, 31), None, None, None, None, None, None, None]
    assert _one_column(spark, values, written_date) == expected


def test_iso_week_is_not_moved_into_the_week_year(spark):
    values = ["2019-12-31T10:00:00Z", "2012-01-01", "2012-12-24", "2020-12-31", "2021-01-03"]
    weeks = _one_column(spark, values, lambda c: iso_week(written_date(c)))
    assert weeks == [1, 52, 52, 53, 53]


def test_file_year_comes_from_the_rides_folder(spark):
    values = ["rides/2019/batch-00001.jsonl", "file:/data/landing/rides/2022/batch-00000.jsonl", "other/2019/x.jsonl"]
    assert _one_column(spark, values, file_year) == [2019, 2022, None]


def test_written_timestamp_defaults_to_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = ["2019-05-04T13:02:11Z", "2019-05-04 13:02:11", "2019-05-04T13:02:11-05:00", "2019-05-04T25:00:00", "N/A"]
        df = spark.createDataFrame([(v,) for v in values], "s string")
        micros = [r[0] for r in df.select(F.unix_micros(written_timestamp_utc(F.col("s")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    base = int(datetime.datetime(2019, 5, 4, 13, 2, 11, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    assert micros == [base, base, base + 5 * 3600 * 1_000_000, None, None]
