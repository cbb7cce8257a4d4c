"""Trips along the clock: the nearest trip of another source, and how many are under way at once.

A busy vendor may hold a large part of all trips, so no step sorts a vendor's
trips as a whole. Both sides are first reduced to one row per vendor and second;
sorting then happens within an hour or a day of one vendor, whose seconds are
few, and what an earlier stretch passes on is added from a small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfleet.functions import DAY_SECONDS, second_date, second_text, written_second
from ledgerfleet.operators.trips import distinct_trips, registered_trips

HOUR_SECONDS = 3600


def nearest_trips(sent: DataFrame, filed: DataFrame, minutes: int = 5) -> DataFrame:
    """Each trip of ``sent`` with the trip of ``filed`` by the same vendor whose pickup is nearest in time.

    Adds ``gap_seconds`` (the found pickup minus the own one), ``file_distance``
    and ``file_total``. Trips without one at most ``minutes`` away are left out,
    as are those without a vendor code or a written pickup time. Of equally
    near trips the earlier is taken, then the one with the smaller distance,
    then the smaller total, NULLs last. One filed trip may serve several.
    """
    reach = 60 * minutes
    width = max(HOUR_SECONDS, 2 * reach)
    second = written_second(F.col("pickup_datetime"))

    def stretch(column):
        return F.floor(column / width)

    # Of the trips filed for one second, only the first in order can be the answer.
    first = F.min(F.struct(F.isnull("trip_distance"), "trip_distance", F.isnull("total_amount"), "total_amount"))
    held = (
        filed.select("vendor_id", second.alias("second"), "trip_distance", "total_amount")
        .dropna(subset=["vendor_id", "second"])
        .groupBy("vendor_id", "second")
        .agg(first.alias("trip"))
    )
    # A trip near the edge of its stretch of time is also seen from the next one.
    edges = F.array_distinct(F.array(stretch(F.col("second") - reach), stretch(F.col("second") + reach)))
    held = held.select("vendor_id", F.explode(edges).alias("stretch"), "second", F.struct("second", "trip").alias("found"))
    asked = sent.withColumn("second", second)
    moments = (
        asked.select("vendor_id", stretch(F.col("second")).alias("stretch"), "second")
        .dropna()
        .distinct()
        .withColumn("found", F.lit(None).cast(held.schema["found"].dataType))
    )
    by_time = Window.partitionBy("vendor_id", "stretch")
    candidates = F.array(
        F.last("found", ignorenulls=True).over(by_time.orderBy("second")),
        F.last("found", ignorenulls=True).over(by_time.orderBy(F.desc("second"))),
    )
    gap = F.col("found.second") - F.col("second")
    near = (
        moments.withColumn("asked", F.lit(True))
        .unionByName(held.withColumn("asked", F.lit(False)))
        .withColumn("candidates", candidates)
        .filter("asked")
        .select(
            "vendor_id",
            "second",
            F.array_min(
                F.transform(
                    F.filter("candidates", lambda c: c.isNotNull()),
                    lambda c: F.struct(F.abs(c["second"] - F.col("second")).alias("away"), c["second"].alias("second"), c["trip"].alias("trip")),
                )
            ).alias("found"),
        )
        .filter(F.col("found.away") <= reach)
        .select(
            "vendor_id",
            "second",
            gap.alias("gap_seconds"),
            F.col("found.trip.trip_distance").alias("file_distance"),
            F.col("found.trip.total_amount").alias("file_total"),
        )
    )
    return asked.join(near, ["vendor_id", "second"]).drop("second")


def peak_trips_by_day(
    trips: DataFrame, registry: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """vendor_id, pickup_date, peak_trips and peak_at: the most trips of a vendor under way at once on each day.

    A trip is under way from its pickup up to, but not including, its drop-off,
    also past midnight. Only moments at which a trip begins are looked at; of
    several with the most trips the earliest is reported. Repeated rows count
    once; trips of unregistered vendors, without both written times, or that end
    no later than they begin are left out. ``store`` writes a table and reads it
    back: the changes per vendor and second are used twice.
    """
    times = {"begin": written_second(F.col("pickup_datetime")), "end": written_second(F.col("dropoff_datetime"))}
    timed = distinct_trips(registered_trips(trips, registry)).select(
        "vendor_id", *(time.alias(name) for name, time in times.items())
    )
    changes = F.array(
        F.struct(F.col("begin").alias("second"), F.lit(1).alias("begun"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("second"), F.lit(0).alias("begun"), F.lit(-1).alias("change")),
    )
    moments = store(
        timed.filter("end > begin")
        .select("vendor_id", F.inline(changes))
        .groupBy("vendor_id", "second")
        .agg(F.sum("begun").alias("begun"), F.sum("change").alias("change"))
        .withColumn("day", F.floor(F.col("second") / DAY_SECONDS))
    )
    earlier = Window.partitionBy("vendor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy("vendor_id", "day")
        .agg(F.sum("change").alias("change"))
        .select("vendor_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    )
    so_far = F.sum("change").over(Window.partitionBy("vendor_id", "day").orderBy("second"))
    return (
        moments.withColumn("so_far", so_far)
        .filter("begun > 0")
        .join(carried, ["vendor_id", "day"])
        .groupBy("vendor_id", "day")
        .agg(F.max(F.struct((F.col("carried") + F.col("so_far")).alias("trips"), (-F.col("second")).alias("minus"))).alias("peak"))
        .select(
            "vendor_id",
            second_date(-F.col("peak.minus")).alias("pickup_date"),
            F.col("peak.trips").alias("peak_trips"),
            second_text(-F.col("peak.minus")).alias("peak_at"),
        )
    )
