"""Data-quality and duplicate reports.

Exact duplicate counting needs every distinct row once. The trip reports
group by a 128-bit row digest (plus the file or year) rather than by all
eighteen fields, so the shuffle carries a few bytes per row; partial
aggregation collapses repeats inside each task before the shuffle, so a row
repeated across a third of the input costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.functions import file_year, is_missing, iso_week, parse_decimal, written_date
from ledgerfleet.operators.loans import drop_blank_rows
from ledgerfleet.operators.trips import with_payment_method
from ledgerfleet.sources.loans import blank_row
from ledgerfleet.sources.schemas import LEDGER_FIELDS, LEDGER_NUMERIC_FIELDS, TRIP_RECORD_SCHEMA

TRIP_SOURCE_COLUMNS = tuple(TRIP_RECORD_SCHEMA.fieldNames())


def row_digest(columns) -> list:
    """A 128-bit digest of whole rows as two 64-bit hash columns; NULLs compare equal.

    The two hashes chain the fields in opposite orders from different
    starting values, and both include the row's NULL pattern (Spark's
    multi-column hash skips NULL fields, so ``(a, NULL)`` and ``(NULL, a)``
    would otherwise collide). Grouping by the digest instead of by every
    field shuffles about 16 bytes per row; two different rows share a digest
    with probability about n^2 / 2^129 (1e-15 for 10^12 rows).
    """
    cols = [F.col(c) for c in columns]
    nulls = F.array(*[c.isNull() for c in cols])
    return [
        F.xxhash64(*cols, nulls).alias("_h1"),
        F.xxhash64(F.lit("reverse"), nulls, *reversed(cols)).alias("_h2"),
    ]


def trip_duplicate_report(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies per source file.

    Rows are grouped by file and row digest; partial aggregation collapses
    repeats inside each task, so a row repeated across a third of the input
    costs one row per task.
    """
    return (
        raw.groupBy("source_file", *row_digest(TRIP_SOURCE_COLUMNS))
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("source_file")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
    )


def trip_quality_report(raw: DataFrame, registry: DataFrame, methods: DataFrame) -> DataFrame:
    """Data-quality counts per file year; every count includes repeats.

    Each row's checks are computed where it is read (the registry and the
    payment lookup are broadcast-sized lookups); rows are then grouped by
    year and row digest, so the shuffle carries a digest and a few flags
    instead of whole rows, and copies collapse before it.
    """
    pickup_date = written_date(F.col("pickup_datetime"))
    listed = registry.select("vendor_id", F.lit(True).alias("_listed"))
    checked = with_payment_method(raw.join(listed, "vendor_id", "left"), methods)
    year = file_year(F.col("source_file"))
    flags = {
        "null_vendor": F.col("vendor_id").isNull(),
        "unregistered_vendor": F.col("vendor_id").isNotNull() & F.col("_listed").isNull(),
        "null_distance": F.col("trip_distance").isNull(),
        "negative_distance": F.coalesce(F.col("trip_distance") < 0, F.lit(False)),
        "no_week": iso_week(pickup_date).isNull(),
        "late_filed": F.coalesce(pickup_date.isNotNull() & (F.year(pickup_date) != year), F.lit(False)),
        "unmatched_payment": F.col("payment_method").isNull(),
    }
    rows = checked.select(
        year.alias("year"),
        *row_digest(TRIP_SOURCE_COLUMNS),
        *[cond.cast("int").alias(name) for name, cond in flags.items()],
    )
    # Copies share every field, hence every flag; max() keeps that value.
    distinct = rows.groupBy("year", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(name).alias(name) for name in flags]
    )
    return distinct.groupBy("year").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
        *[F.sum(F.col(name) * F.col("copies")).cast("long").alias(name) for name in flags],
    )


def row_hash(columns) -> "F.Column":
    """A 64-bit hash of whole rows in which NULLs compare equal.

    Spark's multi-column hash skips NULL fields, so ``(a, NULL)`` and
    ``(NULL, a)`` would hash alike; hashing the NULL pattern as well keeps
    them apart.
    """
    cols = [F.col(c) for c in columns]
    return F.xxhash64(*cols, F.array(*[c.isNull() for c in cols]))


def approx_distinct_trips(trips: DataFrame, lg_k: int = 16) -> DataFrame:
    """Rows and an estimate of distinct rows per file year (HyperLogLog sketch).

    Each group keeps one mergeable sketch of ``2**lg_k`` registers (relative
    error about ``1.04 / sqrt(2**lg_k)``, 0.4% by default), whatever the
    number of rows; partial sketches are merged after the shuffle.
    """
    return trips.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(row_hash(TRIP_SOURCE_COLUMNS), lg_k)).alias("distinct_trips"),
    )


def approx_vendors_per_week(trips: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct vendor codes (as written) active in each (year, week).

    NULL codes are not counted (a week with only NULL codes reports 0).
    Small counts are kept exactly by the sketch; large ones carry a relative
    error of about ``1.04 / sqrt(2**lg_k)``.
    """
    # The sketch skips empty text, so it gets the codes' hashes.
    code = F.when(F.col("vendor_id").isNotNull(), F.xxhash64("vendor_id"))
    return (
        trips.filter(F.col("week").isNotNull())
        .groupBy("year", "week")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(code, lg_k)).alias("vendors"))
    )


# ---------------------------------------------------------------- loan ledger


def loan_quality_report(raw: DataFrame) -> DataFrame:
    """Rows, missing and unparseable fields and blank lines per ledger column.

    One aggregation pass computes every count; the wide one-row result is
    then unpivoted into one row per column.
    """
    blank = blank_row(raw)
    measures = [F.count(F.lit(1)).alias("rows"), F.count_if(blank).alias("blank_lines")]
    for name in LEDGER_FIELDS:
        c = F.col(name)
        measures.append(F.count_if(is_missing(c)).alias(f"missing__{name}"))
        if name in LEDGER_NUMERIC_FIELDS:
            bad = ~is_missing(c) & parse_decimal(c).isNull()
            measures.append(F.count_if(bad).alias(f"unparseable__{name}"))
        else:
            measures.append(F.lit(0).cast("long").alias(f"unparseable__{name}"))
    wide = raw.agg(*measures)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"missing__{name}").alias("missing"),
                F.col(f"unparseable__{name}").alias("unparseable"),
            )
            for name in LEDGER_FIELDS
        ]
    )
    return wide.select("rows", "blank_lines", F.inline(per_column)).select(
        "column_name", "rows", "missing", "unparseable", "blank_lines"
    )


def loan_duplicate_contracts(raw: DataFrame) -> DataFrame:
    """Groups of non-blank ledger rows whose thirteen fields are equal as stored text.

    ``row_indexes`` lists every index of the group in ascending order, as
    the report asks; ``collect_list`` merges partial lists per task, so the
    group is never materialised as rows on one executor before the final
    merge.
    """
    fields = list(LEDGER_FIELDS)
    return (
        drop_blank_rows(raw)
        .groupBy(*fields)
        .agg(
            F.min("row_index").alias("first_row_index"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("row_index")).alias("row_indexes"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_row_index", "copies", "row_indexes")
    )
