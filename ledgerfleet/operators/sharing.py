"""Trips that could have shared a cab: others begin and end nearby at about the same time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfleet.functions import second_text, written_second
from ledgerfleet.operators.places import AREAS_A_DEGREE, has_position
from ledgerfleet.operators.trips import distinct_trips

COORDINATES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
# A tile is so many limits long in time and in both pickup coordinates.
TILE = 8
# Tiles with more trips are cut into blocks, two limits long on all five axes.
CROWDED_TRIPS = 1000


def _reached(axis: Column, length: int) -> Column:
    """The stretches of ``length`` limits that hold all within one limit of a point: one, or two next to an edge."""
    return F.array_distinct(F.array(F.floor((axis - 1) / length), F.floor((axis + 1) / length)))


def shareable_by_month(
    trips: DataFrame, store: Callable[[DataFrame], DataFrame], minutes: int = 10, crowded_trips: int = CROWDED_TRIPS
) -> DataFrame:
    """pickup_month, trip_count and shareable_trips: how many trips another one could have joined.

    A trip is shareable when another, of any vendor, has a pickup time at most
    ``minutes`` away and all four coordinates at most 1/128 degree away. Repeated rows
    count once; only trips with a written pickup time and both positions count.

    Trips are dealt into cells as long and wide as these limits, so that all trips of
    one cell may share: busy places are settled by counting. Only a trip that is alone in its
    cell is compared with those around it. It is sent to the tiles that it reaches, seldom more
    than two, and to small blocks only within tiles of more than ``crowded_trips`` trips.
    ``store`` keeps the trips, which are read several times.
    """
    placed = distinct_trips(trips.filter(has_position(*COORDINATES[:2]) & has_position(*COORDINATES[2:])))
    place = ("second", *COORDINATES)
    points = store(
        placed.select(written_second(F.col("pickup_datetime")).alias("second"), *COORDINATES).filter("second is not null")
    )
    # Every axis is measured in its limit.
    axes = [F.col("second") / F.lit(60.0 * minutes), *(F.col(name) * AREAS_A_DEGREE for name in COORDINATES)]
    cells = points.groupBy(*(F.floor(axis).alias(f"cell_{i}") for i, axis in enumerate(axes)))
    alone = store(cells.agg(F.count("*").alias("n"), *(F.min(name).alias(name) for name in place)).filter("n = 1").select(*place))

    # Tiles and blocks go by a hash of their place: two that share one only cause needless comparisons.
    tiled = points.withColumn("tile", F.xxhash64(*(F.floor(axis / TILE) for axis in axes[:3])))
    crowded = store(tiled.groupBy("tile").count().filter(F.col("count") > crowded_trips).select("tile", F.lit(True).alias("crowded")))
    own_block = F.when(F.col("crowded"), F.xxhash64(*(F.floor(axis / 2) for axis in axes)))
    around = tiled.join(crowded, "tile", "left").select(
        F.coalesce(own_block, "tile").alias("met_at"), *(F.col(name).alias(f"other_{name}") for name in place)
    )

    asking = alone
    for i, axis in enumerate(axes[:3]):
        asking = asking.withColumn(f"tile_{i}", F.explode(_reached(axis, TILE)))
    asking = asking.select(*place, F.xxhash64("tile_0", "tile_1", "tile_2").alias("tile")).join(crowded, "tile", "left")
    in_blocks = asking.filter("crowded")
    for i, axis in enumerate(axes):
        in_blocks = in_blocks.withColumn(f"block_{i}", F.explode(_reached(axis, 2)))
    # A block belongs to one tile; the trip reaches it from there only.
    in_blocks = in_blocks.filter(F.col("tile") == F.xxhash64(*(F.floor(F.col(f"block_{i}") * 2 / TILE) for i in range(3))))
    block = F.xxhash64(*(f"block_{i}" for i in range(len(axes))))
    asking = asking.filter("crowded is null").select(F.col("tile").alias("met_at"), *place).unionByName(
        in_blocks.select(block.alias("met_at"), *place)
    )

    near = F.abs(F.col("second") - F.col("other_second")) <= 60 * minutes
    for name in COORDINATES:
        near &= F.abs(F.col(name) - F.col(f"other_{name}")) <= 1 / AREAS_A_DEGREE
    # No other trip has the very place of one that is alone in its cell.
    itself = F.lit(True)
    for name in place:
        itself &= F.col(name) == F.col(f"other_{name}")
    joined = asking.join(around, (asking["met_at"] == around["met_at"]) & near & ~itself, "left_semi").select(*place).distinct()

    def by_month(rows: DataFrame, trips: int, shared: int) -> DataFrame:
        month = F.substring(second_text(F.col("second")), 1, 7).alias("pickup_month")
        return rows.groupBy(month).agg((F.count("*") * trips).alias("trips"), (F.count("*") * shared).alias("shared"))

    # All trips are shareable but those that are alone and have nobody around.
    return (
        by_month(points, 1, 1)
        .unionByName(by_month(alone, 0, -1))
        .unionByName(by_month(joined, 0, 1))
        .groupBy("pickup_month")
        .agg(F.sum("trips").alias("trip_count"), F.sum("shared").alias("shareable_trips"))
    )
