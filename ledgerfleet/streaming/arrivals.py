"""When the feed's lines arrived: bursts of lines on each channel and the silences between them.

A micro-batch is reduced to one row per channel and stretch of time as long as
the shortest silence. Lines of one stretch always belong to one burst, so these rows,
a few per channel and day however many lines there are, are all that is kept; bursts
that run over several stretches or batches are put together when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfleet.streaming.feed import FeedSource, read_feed_stream
from ledgerfleet.streaming.ingest import BATCH_COLUMN, write_batch

HOUR_MICROS = 3_600_000_000
ARRIVALS_SCHEMA = "channel int, stretch bigint, first bigint, last bigint, line_count bigint, ingest_batch bigint"


def _added_up(rows: DataFrame, first: str, last: str, lines) -> DataFrame:
    return rows.groupBy("channel", "stretch").agg(
        F.min(first).alias("first"), F.max(last).alias("last"), lines.alias("line_count")
    )


def start_arrival_counts(
    spark: SparkSession,
    feed: FeedSource,
    out: str,
    checkpoint: str,
    hours: float,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the lines per channel and stretch of ``hours`` at ``out``; returns the ``StreamingQuery``.

    Every line counts, whatever it holds. A retried micro-batch replaces its own rows.
    """
    micros = F.unix_micros("arrived_at")
    lines = read_feed_stream(spark, feed, max_files_per_trigger, "channel int, arrived_at timestamp").select(
        "channel", micros.alias("at"), F.floor(micros / round(hours * HOUR_MICROS)).alias("stretch")
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        counted = _added_up(batch, "at", "at", F.count("*"))
        write_batch(counted.withColumn(BATCH_COLUMN, F.lit(batch_id)), out, (BATCH_COLUMN,))

    writer = lines.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def bursts(arrivals: DataFrame, hours: float) -> DataFrame:
    """The bursts of each channel: a line more than ``hours`` after the one before it starts a new one.

    Returns channel, started_at, ended_at, line_count and silent_hours since the channel's
    previous burst, NULL for its first.
    """
    stretches = _added_up(arrivals, "first", "last", F.sum("line_count"))
    in_order = Window.partitionBy("channel").orderBy("first")
    starts = F.col("first") - F.lag("last").over(in_order) > round(hours * HOUR_MICROS)
    found = (
        stretches.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int"))
        .withColumn("burst", F.sum("starts").over(in_order))
        .groupBy("channel", "burst")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("line_count").alias("line_count"))
    )
    silent = (F.col("first") - F.lag("last").over(in_order)) / F.lit(float(HOUR_MICROS))
    return found.select(
        "channel",
        F.timestamp_micros("first").alias("started_at"),
        F.timestamp_micros("last").alias("ended_at"),
        "line_count",
        silent.alias("silent_hours"),
    )
