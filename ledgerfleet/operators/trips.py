"""Trip operators: filters, lookups, the shared pre-aggregate and rankings.

The pattern throughout is *aggregate first, then join*. Trip rows are
reduced once to ``vendor_week_matrix`` (one row per year, vendor code as
written and week), with partial aggregation before the shuffle so that a hot
vendor or week costs one row per task. Rankings, lookups and zero-filling
then run on that small table. Lookups (vendor registry, payment methods) are
joined without broadcast hints: Spark broadcasts them while their measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
shuffle join beyond it, and adaptive execution re-checks the size at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfleet.sources.schemas import TRIP_RECORD_SCHEMA

TRIP_VIEW = ("year", "week", "source_file", "vendor_id", "pickup_datetime", "trip_distance", "payment_type")
SOURCE_COLUMNS = tuple(TRIP_RECORD_SCHEMA.fieldNames())


def trip_view(trips: DataFrame) -> DataFrame:
    """The columns trip listings report."""
    return trips.select(*TRIP_VIEW)


# ---------------------------------------------------------------- row filters


def measured_trips(trips: DataFrame) -> DataFrame:
    """Trips with a distance; zero, negative and outlying distances count."""
    return trips.filter(F.col("trip_distance").isNotNull())


def vendor_trips(
    trips: DataFrame, vendor_id: str | Column, year: int | Column, week: int | Column | None = None
) -> DataFrame:
    """One vendor's trips (exact code) of one year, optionally of one week.

    Trips with no week match only when no week is asked for.
    """
    vendor = vendor_id if isinstance(vendor_id, Column) else F.lit(vendor_id)
    wanted_year = year if isinstance(year, Column) else F.lit(year)
    cond = (F.col("vendor_id") == vendor) & (F.col("year") == wanted_year)
    if week is not None:
        cond = cond & (F.col("week") == (week if isinstance(week, Column) else F.lit(week)))
    return trips.filter(cond)


def complete_rows(raw: DataFrame) -> DataFrame:
    """Raw trip rows in which no field is NULL (empty strings and zeros count as present)."""
    return raw.dropna(how="any", subset=list(SOURCE_COLUMNS))


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Trips equal in every source field (NULLs equal) once per file year."""
    return trips.select("year", *SOURCE_COLUMNS).distinct()


def late_filed_trips(trips: DataFrame) -> DataFrame:
    """Trips filed in a file whose year differs from the pickup date's calendar year."""
    pickup_year = F.year("pickup_date")
    return trips.filter(F.col("pickup_date").isNotNull() & (pickup_year != F.col("year"))).select(
        *TRIP_VIEW, pickup_year.alias("pickup_year")
    )


# ---------------------------------------------------------------- lookups


def registered_trips(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Trips whose vendor code is in the registry (semi join: never repeats a trip)."""
    return trips.join(registry.select("vendor_id"), "vendor_id", "left_semi")


def with_vendor_name(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered trips with ``vendor_name``; the registry has one row per code."""
    return trips.join(registry.select("vendor_id", "vendor_name"), "vendor_id", "inner")


def with_payment_method(trips: DataFrame, methods: DataFrame) -> DataFrame:
    """Add ``payment_method`` by exact code; NULL when no code matches.

    ``methods`` has one row per code as written, so the left join never
    repeats a trip; case is never folded.
    """
    return trips.join(methods, "payment_type", "left")


def with_registration(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``registered`` and ``vendor_name`` to every trip (left lookup)."""
    lookup = registry.select("vendor_id", "vendor_name", F.lit(True).alias("_listed"))
    return (
        trips.join(lookup, "vendor_id", "left")
        .withColumn("registered", F.coalesce(F.col("_listed"), F.lit(False)))
        .drop("_listed")
    )


# ---------------------------------------------------------------- pre-aggregate


def vendor_week_matrix(trips: DataFrame) -> DataFrame:
    """Trips, measured trips and distance per year, vendor code as written and week.

    NULL codes and NULL weeks form their own groups, so every other trip
    report can be derived from this table without another pass over trips.
    """
    return trips.groupBy("year", "vendor_id", "week").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("trip_distance").alias("measured_trips"),
        F.sum("trip_distance").alias("total_distance"),
    )


def weekly_counts(matrix: DataFrame) -> DataFrame:
    """Trips per (year, week) with a week, any vendor, measured or not."""
    return (
        matrix.filter(F.col("week").isNotNull())
        .groupBy("year", "week")
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def active_weeks(matrix: DataFrame) -> DataFrame:
    """Distinct (year, week) pairs with a week."""
    return matrix.filter(F.col("week").isNotNull()).select("year", "week").distinct()


def top_weeks(matrix: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest weeks of each year; ties go to the lower week number."""
    order = Window.partitionBy("year").orderBy(F.col("trip_count").desc(), F.col("week").asc())
    return (
        weekly_counts(matrix)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("year", "rank", "week", "trip_count")
    )


def busiest_weeks(matrix: DataFrame) -> DataFrame:
    """The week with the most trips in each year, lowest week number on ties."""
    return top_weeks(matrix, 1).select("year", "week", "trip_count")


def weekly_cumulative(matrix: DataFrame) -> DataFrame:
    """Weekly counts with the running total through the weeks of each year."""
    running = (
        Window.partitionBy("year")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weekly_counts(matrix).withColumn("cumulative_trips", F.sum("trip_count").over(running))


def yearly_totals(matrix: DataFrame) -> DataFrame:
    """All trips, measured trips and total distance per file year."""
    return matrix.groupBy("year").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("measured_trips").alias("measured_trips"),
        F.sum("total_distance").alias("total_distance"),
    )


def vendor_year_totals(matrix: DataFrame) -> DataFrame:
    """Trips, measured trips and distance per year and vendor code as written."""
    return matrix.groupBy("year", "vendor_id").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("measured_trips").alias("measured_trips"),
        F.sum("total_distance").alias("total_distance"),
    )


def distance_by_vendor(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Total measured distance per registered vendor and year with a measured trip."""
    totals = vendor_year_totals(matrix).filter(F.col("measured_trips") > 0)
    return registered_trips(totals, registry).select("year", "vendor_id", "total_distance")


def unregistered_vendor_trips(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Trips per year for codes missing from the registry (NULL codes included)."""
    totals = vendor_year_totals(matrix)
    return totals.join(registry.select("vendor_id"), "vendor_id", "left_anti").select(
        "year", "vendor_id", "trip_count", "measured_trips"
    )


# ---------------------------------------------------------------- vendor ranking

# Distances are compared to this many decimals: sums of the same trips added up
# in another order differ in their last digits.
DISTANCE_DECIMALS = 6


def vendor_order() -> tuple[Column, ...]:
    """Most measured trips, larger distance (none last), name (binary, NULL last), code."""
    return (
        F.col("trip_count").desc(),
        F.round("total_distance", DISTANCE_DECIMALS).desc_nulls_last(),
        F.col("vendor_name").asc_nulls_last(),
        F.col("vendor_id").asc(),
    )


def _years_present(matrix: DataFrame) -> Column:
    """Sorted array of the file years present among trips, as a scalar subquery.

    The array holds one entry per calendar year, so it stays tiny at any
    data size; it is computed once and attached to every registered vendor.
    """
    return matrix.select(F.sort_array(F.collect_set("year"))).scalar()


def vendor_year_grid(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registered vendor in every year present, with its measured trips and distance.

    Idle vendors get ``trip_count`` 0 and a NULL distance.
    """
    grid = registry.select("vendor_id", "vendor_name", F.explode(_years_present(matrix)).alias("year"))
    totals = vendor_year_totals(matrix).select(
        "year", "vendor_id", F.col("measured_trips").alias("_measured"), "total_distance"
    )
    return grid.join(totals, ["year", "vendor_id"], "left").select(
        "year",
        "vendor_id",
        "vendor_name",
        F.coalesce(F.col("_measured"), F.lit(0)).alias("trip_count"),
        F.when(F.col("_measured") > 0, F.col("total_distance")).alias("total_distance"),
    )


def rank_vendors(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank every registered vendor within each year.

    Order: most measured trips, larger total distance (none ranks below
    any), vendor name in binary order with NULL last, then vendor code.
    """
    order = Window.partitionBy("year").orderBy(*vendor_order())
    return vendor_year_grid(matrix, registry).withColumn("rank", F.row_number().over(order))


def top_vendors(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """The first vendor of each year under ``rank_vendors``' order."""
    return (
        rank_vendors(matrix, registry)
        .filter(F.col("rank") == 1)
        .select("year", "vendor_id", "vendor_name", "trip_count", "total_distance")
    )


def trips_by_vendor(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Measured trips of every registered vendor in every year present, zero-filled."""
    return vendor_year_grid(matrix, registry).select("year", "vendor_id", "trip_count")


def vendor_yearly_growth(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Year-over-year change of each registered vendor's measured trips.

    The previous value is the one of year minus 1, not of the previous year
    present, so it is a join on ``year - 1`` rather than a ``lag``.
    """
    current = trips_by_vendor(matrix, registry)
    previous = current.select(
        (F.col("year") + 1).alias("year"), "vendor_id", F.col("trip_count").alias("prev_trip_count")
    )
    return (
        current.join(previous, ["year", "vendor_id"], "left")
        .withColumn(
            "growth",
            F.try_divide(
                (F.col("trip_count") - F.col("prev_trip_count")).cast("double"),
                F.col("prev_trip_count").cast("double"),
            ),
        )
        .select("year", "vendor_id", "trip_count", "prev_trip_count", "growth")
    )


def top_vendor_per_week(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """The leading registered vendor of every (year, week) with a measured trip."""
    cells = matrix.filter(F.col("week").isNotNull() & (F.col("measured_trips") > 0))
    named = with_vendor_name(cells, registry).select(
        "year",
        "week",
        "vendor_id",
        "vendor_name",
        F.col("measured_trips").alias("trip_count"),
        "total_distance",
    )
    order = Window.partitionBy("year", "week").orderBy(*vendor_order())
    return (
        named.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .select("year", "week", "vendor_id", "vendor_name", "trip_count")
    )


def _cell_counts(matrix: DataFrame) -> DataFrame:
    """All trips per (year, vendor code, week); the matrix is already unique on those."""
    return matrix.select("year", "vendor_id", "week", "trip_count")


def top_vendor_in_busiest_week(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Per year: the top vendor, the busiest week, and that vendor's trips in it.

    Years without a busiest week give no row. The count covers all trips of
    the vendor in that week, measured or not; 0 if it had none.
    """
    busiest = busiest_weeks(matrix).select("year", "week")
    top = top_vendors(matrix, registry).select("year", "vendor_id", "vendor_name")
    answer = busiest.join(top, "year", "inner")
    return (
        answer.join(_cell_counts(matrix), ["year", "vendor_id", "week"], "left")
        .select(
            "year",
            "vendor_id",
            "vendor_name",
            "week",
            F.coalesce(F.col("trip_count"), F.lit(0)).alias("trip_count"),
        )
    )


def trip_analysis(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """The yearly trip answers for every year present among trips."""
    top = top_vendors(matrix, registry).select(
        "year",
        F.col("vendor_id").alias("top_vendor_id"),
        F.col("vendor_name").alias("top_vendor_name"),
        F.col("trip_count").alias("top_vendor_trips"),
        F.col("total_distance").alias("top_vendor_distance"),
    )
    busiest = busiest_weeks(matrix).select(
        "year", F.col("week").alias("busiest_week"), F.col("trip_count").alias("busiest_week_trips")
    )
    cells = _cell_counts(matrix).select(
        "year",
        F.col("vendor_id").alias("top_vendor_id"),
        F.col("week").alias("busiest_week"),
        F.col("trip_count").alias("_cell"),
    )
    return (
        top.join(busiest, "year", "left")
        .join(cells, ["year", "top_vendor_id", "busiest_week"], "left")
        .select(
            "year",
            "top_vendor_id",
            "top_vendor_name",
            "top_vendor_trips",
            "top_vendor_distance",
            "busiest_week",
            "busiest_week_trips",
            F.when(F.col("busiest_week").isNotNull(), F.coalesce(F.col("_cell"), F.lit(0))).alias(
                "top_vendor_week_trips"
            ),
        )
    )


def vendor_share_in_busiest_week(matrix: DataFrame, registry: DataFrame) -> DataFrame:
    """Each registered vendor's trips and share of its year's busiest week."""
    busiest = busiest_weeks(matrix).select("year", "week", F.col("trip_count").alias("_week_total"))
    cells = _cell_counts(matrix).join(busiest, ["year", "week"], "inner")
    return (
        registered_trips(cells, registry)
        .filter(F.col("trip_count") > 0)
        .select(
            "year",
            "week",
            "vendor_id",
            "trip_count",
            (F.col("trip_count") / F.col("_week_total")).alias("share"),
        )
    )


def vendor_trips_in_weeks(matrix: DataFrame, vendor_id: str | Column, weeks: DataFrame) -> DataFrame:
    """One vendor's trips (exact code) in each requested (year, week); 0 when it had none."""
    vendor = vendor_id if isinstance(vendor_id, Column) else F.lit(vendor_id)
    counts = (
        matrix.filter(F.col("vendor_id") == vendor)
        .groupBy("year", "week")
        .agg(F.sum("trip_count").alias("_n"))
    )
    return weeks.select("year", "week").join(counts, ["year", "week"], "left").select(
        "year", "week", F.coalesce(F.col("_n"), F.lit(0)).alias("trip_count")
    )


def trips_in_weeks(trips: DataFrame, weeks: DataFrame) -> DataFrame:
    """Trips whose (year, week) is listed in ``weeks`` (semi join, repeats kept)."""
    return trips.join(weeks.select("year", "week"), ["year", "week"], "left_semi")


# ---------------------------------------------------------------- payment methods


def payment_method_mix(trips: DataFrame, registry: DataFrame, methods: DataFrame) -> DataFrame:
    """Trips and share per payment method of each registered vendor and year.

    Trips are first reduced to (year, vendor, code) counts; the registry and
    the payment lookup are joined to that small table.
    """
    by_code = trips.groupBy("year", "vendor_id", "payment_type").agg(F.count(F.lit(1)).alias("_n"))
    named = with_payment_method(registered_trips(by_code, registry), methods)
    mix = named.groupBy("year", "vendor_id", "payment_method").agg(F.sum("_n").alias("trip_count"))
    vendor_total = Window.partitionBy("year", "vendor_id")
    return mix.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(vendor_total))


def weekly_payment_methods(trips: DataFrame, methods: DataFrame) -> DataFrame:
    """Trips per (year, week, payment method) over trips with a week."""
    by_code = (
        trips.filter(F.col("week").isNotNull())
        .groupBy("year", "week", "payment_type")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        with_payment_method(by_code, methods)
        .groupBy("year", "week", "payment_method")
        .agg(F.sum("_n").alias("trip_count"))
    )


def revenue(trips: DataFrame, registry: DataFrame, methods: DataFrame) -> DataFrame:
    """Money taken in per year, registered vendor and payment method, each trip counted once.

    Rows equal in every source field are one trip filed more than once. They
    are reduced within each task first, so a row repeated a great many times
    is dealt out once per task. Sums skip NULLs and are NULL without a value.
    """
    distinct = distinct_trips(registered_trips(trips, registry))
    sums = {
        "fares": "fare_amount",
        "surcharges": "surcharge",
        "tips": "tip_amount",
        "tolls": "tolls_amount",
        "total": "total_amount",
    }
    by_code = distinct.groupBy("year", "vendor_id", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"), *(F.sum(column).alias(name) for name, column in sums.items())
    )
    named = with_vendor_name(with_payment_method(by_code, methods), registry)
    return named.groupBy("year", "vendor_id", "vendor_name", "payment_method").agg(
        F.sum("trip_count").alias("trip_count"), *(F.sum(name).alias(name) for name in sums)
    )
