"""Approximate quantiles with mergeable sketches.

``percentile_approx`` keeps a fixed-size quantile summary per group and
merges partial summaries after the shuffle, so a group holding a third of
all rows costs the same memory as a small one. The returned values are
values of the group; with ``accuracy`` A the rank error is at most n / A.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfleet.operators.loans import normalized_segment
from ledgerfleet.operators.trips import registered_trips

DEFAULT_ACCURACY = 10_000


def principal_quartiles_by_segment(loans: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate 0.25, 0.5 and 0.75 quantiles of principal per normalised segment."""
    q = F.percentile_approx("principal", [0.25, 0.5, 0.75], accuracy)
    return (
        loans.filter(F.col("principal").isNotNull())
        .groupBy(normalized_segment().alias("segment"))
        .agg(q.alias("_q"))
        .select(
            "segment",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def distance_percentiles_by_vendor_year(
    trips: DataFrame, registry: DataFrame, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of measured distance per registered vendor and year."""
    measured = registered_trips(trips.filter(F.col("trip_distance").isNotNull()), registry)
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (
        measured.groupBy("year", "vendor_id")
        .agg(q.alias("_q"))
        .select(
            "year",
            "vendor_id",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distance_fences(
    measured: DataFrame, low: float = 0.01, high: float = 0.99, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """The approximate ``low`` and ``high`` quantiles of measured distance per vendor and year."""
    fences = measured.groupBy("year", "vendor_id").agg(
        F.percentile_approx("trip_distance", [low, high], accuracy).alias("_q")
    )
    return fences.select("year", "vendor_id", F.col("_q")[0].alias("low_fence"), F.col("_q")[1].alias("high_fence"))


def distance_outliers(measured: DataFrame, fences: DataFrame) -> DataFrame:
    """Measured trips outside their vendor-year's distance fences, and totals without them.

    Pass the fences as a stored table: it has a row per vendor and year, and
    Spark then broadcasts it by its known size instead of shuffling the trips.
    """
    outside = (F.col("trip_distance") < F.col("low_fence")) | (F.col("trip_distance") > F.col("high_fence"))
    return (
        measured.join(fences, ["year", "vendor_id"], "inner")
        .groupBy("year", "vendor_id", "low_fence", "high_fence")
        .agg(
            F.count(F.lit(1)).alias("measured_trips"),
            F.count_if(outside).alias("outlier_trips"),
            F.sum("trip_distance").alias("total_distance"),
            F.coalesce(F.sum(F.when(~outside, F.col("trip_distance"))), F.lit(0.0)).alias("inlier_distance"),
        )
    )
