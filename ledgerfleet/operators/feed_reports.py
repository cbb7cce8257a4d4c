"""Reports on how the trip feeds deliver: lines sent again and again, and how late trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfleet.operators.merge import trip_key

FINAL_SHARE = 0.99


def most_resent_lines(trip_lines: DataFrame, most: int = 100) -> DataFrame:
    """The ``most`` trip lines that were sent most often, of those sent twice or more.

    ``trip_lines`` has line_key (equal for equal texts), feed_offset, channel and
    arrived_at. Ties go to the smaller first offset. Sendings are counted exactly, and
    a line sent a great many times is reduced to a row per task and channel first.
    """
    by_channel = trip_lines.groupBy("line_key", "channel").agg(
        F.count("*").alias("sendings"),
        F.min("feed_offset").alias("first_offset"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return (
        by_channel.groupBy("line_key")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.sum("sendings").alias("sendings"),
            F.count("*").alias("channels"),
            F.min("first_arrived_at").alias("first_arrived_at"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
        .filter("sendings > 1")
        .orderBy(F.desc("sendings"), "first_offset")
        .limit(most)
        .drop("line_key")
    )


def completeness_by_month(trips: DataFrame) -> DataFrame:
    """How late each pickup month's trips arrived, and after how many days its figures are final.

    ``trips`` has the shared trip fields, pickup_date and arrived_at; a trip sent more
    than once counts at its earliest arrival. The lag is the UTC date of arrival minus the pickup
    date. ``final_after_days`` is the smallest number of days, 0 or more, that at most
    1% of the month's trips exceed. Trips without a pickup date are left out.
    """
    day = F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int")
    lags = (
        trips.filter("pickup_date is not null")
        .groupBy(trip_key().alias("trip"), "pickup_date")
        .agg(F.min(day).alias("arrived"))
        .groupBy(F.date_format("pickup_date", "yyyy-MM").alias("pickup_month"), (F.col("arrived") - F.unix_date("pickup_date")).alias("lag"))
        .agg(F.count("*").alias("n"))
    )
    # One row per month and lag from here on.
    month = Window.partitionBy("pickup_month")
    arrived = F.sum("n").over(month.orderBy("lag")) / F.sum("n").over(month)
    return (
        lags.withColumn("arrived", arrived)
        .groupBy("pickup_month")
        .agg(
            F.sum("n").alias("trip_count"),
            *(
                F.coalesce(F.sum(F.when(F.col("lag") <= days, F.col("n"))), F.lit(0)).alias(name)
                for name, days in (("within_1_day", 1), ("within_7_days", 7), ("within_30_days", 30))
            ),
            F.greatest(F.min(F.when(F.col("arrived") >= FINAL_SHARE, F.col("lag"))), F.lit(0)).alias("final_after_days"),
        )
    )
