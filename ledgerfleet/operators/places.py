"""Where trips begin and end: a map of uneven cells, and the commonest routes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfleet.operators.trips import distinct_trips

DEEPEST_LEVEL = 20
# Routes run between squares of 1/128 degree.
AREAS_A_DEGREE = 128
_INFINITY = float("inf")


def _cell(degrees: Column, span: int) -> Column:
    """How many cells of the deepest level lie below ``degrees`` on an axis from -span / 2 to span / 2.

    An edge is a multiple of span / 2**20 degrees. Both sides are compared as
    multiples of 2**-20, which doubles hold exactly, so that a position next to
    an edge falls on its own side.
    """
    scaled = degrees * 2.0**DEEPEST_LEVEL
    guess = F.floor(scaled / span)
    cell = F.when(guess * span > scaled, guess - 1).when((guess + 1) * span <= scaled, guess + 1).otherwise(guess)
    return cell + 2 ** (DEEPEST_LEVEL - 1)


def hot_spots(trips: DataFrame, most: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Trips per cell of a grid whose cells are cut in four until none holds more than ``most`` trips.

    Only trips with a pickup position count: longitude in [-180, 180), latitude in
    [-90, 90), not both 0. A cell includes its west and south edges. Cells at level 20
    are not cut further. Returns level, cell_x and cell_y (cells of that level west and south
    of it), west and south (its edges in degrees) and trip_count.

    Trips are counted once, in cells of the deepest level; ``store`` keeps these
    counts. Those of all larger cells are sums of them, and a cell's siblings,
    at most four, tell whether the cell that they came from had to be cut.
    """
    x, y = F.col("pickup_longitude"), F.col("pickup_latitude")
    placed = trips.filter((x >= -180) & (x < 180) & (y >= -90) & (y < 90) & ~((x == 0) & (y == 0)))
    finest = store(placed.groupBy(_cell(x, 360).alias("x"), _cell(y, 180).alias("y")).agg(F.count("*").alias("n")))

    def above(name: str, levels: Column | int) -> Column:
        return F.floor(F.col(name) / F.pow(F.lit(2.0), F.lit(levels) if isinstance(levels, int) else levels))

    level = F.explode(F.sequence(F.lit(0), F.lit(DEEPEST_LEVEL))).alias("level")
    up = F.lit(DEEPEST_LEVEL) - F.col("level")
    counts = (
        finest.select(level, "x", "y", "n")
        .groupBy("level", above("x", up).alias("cell_x"), above("y", up).alias("cell_y"))
        .agg(F.sum("n").alias("trip_count"))
    )
    siblings = Window.partitionBy("level", above("cell_x", 1), above("cell_y", 1))
    cut_above = (F.col("level") == 0) | (F.sum("trip_count").over(siblings) > most)
    whole = (F.col("trip_count") <= most) | (F.col("level") == DEEPEST_LEVEL)
    cells = F.pow(F.lit(2.0), "level")
    return (
        counts.withColumn("cut_above", cut_above)
        .filter(F.col("cut_above") & whole)
        .select(
            "level",
            "cell_x",
            "cell_y",
            (F.col("cell_x") * 360 / cells - 180).alias("west"),
            (F.col("cell_y") * 180 / cells - 90).alias("south"),
            "trip_count",
        )
    )


def has_position(longitude: str, latitude: str) -> Column:
    """Both coordinates are finite numbers, and not both are 0."""
    finite = [F.abs(F.col(name)) < _INFINITY for name in (longitude, latitude)]
    return finite[0] & finite[1] & ~((F.col(longitude) == 0) & (F.col(latitude) == 0))


def commonest_routes(trips: DataFrame, most: int = 100) -> DataFrame:
    """The ``most`` commonest routes of each file year, from one square of 1/128 degree to another.

    Repeated rows count once, and only trips with both positions count. Ties go
    to the smaller from_x, then from_y, to_x and to_y. ``total`` adds up the
    stated totals, NULL if none is stated. Routes are counted exactly, with
    partial counts per task; each task then passes on only its best of a year.
    """
    ends = {
        "from_x": "pickup_longitude",
        "from_y": "pickup_latitude",
        "to_x": "dropoff_longitude",
        "to_y": "dropoff_latitude",
    }
    placed = trips.filter(
        has_position("pickup_longitude", "pickup_latitude") & has_position("dropoff_longitude", "dropoff_latitude")
    )
    areas = [F.floor(F.col(column) * AREAS_A_DEGREE).alias(name) for name, column in ends.items()]
    routes = (
        distinct_trips(placed)
        .groupBy("year", *areas)
        .agg(F.count("*").alias("trip_count"), F.sum("total_amount").alias("total"))
    )
    order = Window.partitionBy("year").orderBy(F.desc("trip_count"), *ends)
    return (
        routes.withColumn("route_rank", F.row_number().over(order))
        .filter(F.col("route_rank") <= most)
        .select("year", "route_rank", *ends, "trip_count", "total")
    )
