"""Taxi trip jobs over a data folder.

All years are read in one scan with a declared schema; the year of each
trip comes from its file name. Most reports start from the shared
pre-aggregate ``vendor_week_matrix``: one shuffle reduces the trips to a
table whose size depends on years, vendor codes and weeks, never on trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfleet import sources
from ledgerfleet.functions import YEAR_FOLDER, YEAR_SUFFIX
from ledgerfleet.operators import forecast, places, quality, sharing, sketches, timeline
from ledgerfleet.operators import trips as T
from ledgerfleet.plans import tables
from ledgerfleet.plans.output import ensure_checkpoint_dir, replace_partitions, result_path, write_table


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-aggregate as a lazy plan, for jobs that read it once."""
    return T.vendor_week_matrix(tables.trips(spark, data_dir))


def _stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-aggregate checkpointed to the session's checkpoint folder.

    Jobs that read the matrix in several branches (rankings joined back to
    cell counts, a scalar subquery of the years present) would otherwise
    scan the trips once per branch, because each branch prunes the
    aggregate differently and Spark cannot reuse the exchange. The stored
    matrix is small (years x vendor codes x weeks) and its lineage is cut,
    so every branch reads it and the trips are scanned once.
    """
    ensure_checkpoint_dir(spark)
    return _matrix(spark, data_dir).checkpoint()


# ---------------------------------------------------------------- reading


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row with its file year, pickup date and ISO week."""
    return tables.trips(spark, data_dir)


def read_named_trip_files(spark: SparkSession, path: str, year_pattern: str = YEAR_SUFFIX) -> DataFrame:
    """Trips of JSON Lines files that carry the year in their names, whatever folder they are in."""
    return sources.read_trip_files(spark, path, "json", year_pattern)


def read_vendor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor lookup reduced to one row per code, with its name and row count."""
    return tables.registry(spark, data_dir).select(
        "vendor_id", F.col("vendor_name").alias("name"), "registry_rows"
    )


def read_payment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real code-to-method rows of the payment lookup."""
    return tables.payment_methods(spark, data_dir)


def registered_vendor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vendor codes, one row each."""
    return tables.registry(spark, data_dir).select("vendor_id")


# ---------------------------------------------------------------- trip listings


def measured_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a distance."""
    return T.trip_view(T.measured_trips(tables.trips(spark, data_dir)))


def vendor_trips_in_week(
    spark: SparkSession,
    data_dir: str,
    vendor_id: str | None = None,
    year: int | None = None,
    week: int | None = None,
) -> DataFrame:
    """One vendor's trips of one year, optionally of one week.

    By default the vendor is the registered vendor with the most measured
    trips over all years and the year is the earliest file year present;
    both defaults are scalar subqueries planned with the job.
    """
    trips = tables.trips(spark, data_dir)
    vendor = vendor_id
    wanted_year = year
    if vendor is None or wanted_year is None:
        matrix = _stored_matrix(spark, data_dir)
        if vendor is None:
            vendor = overall_top_vendor(matrix, tables.registry(spark, data_dir))
        if wanted_year is None:
            wanted_year = matrix.select(F.min("year")).scalar()
    return T.trip_view(T.vendor_trips(trips, vendor, wanted_year, week))


def complete_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows with every field present."""
    return T.complete_rows(tables.raw_trips(spark, data_dir))


def tag_trip_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its file year and ISO week."""
    return tables.trips(spark, data_dir).select("source_file", "year", "pickup_datetime", "week")


def registered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of registered vendors."""
    return T.trip_view(T.registered_trips(tables.trips(spark, data_dir), tables.registry(spark, data_dir)))


def trips_with_vendor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of registered vendors with the vendor's name."""
    named = T.with_vendor_name(tables.trips(spark, data_dir), tables.registry(spark, data_dir))
    return named.select(*T.TRIP_VIEW, "vendor_name")


def normalize_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its payment method by exact code."""
    trips = T.trip_view(tables.trips(spark, data_dir))
    return T.with_payment_method(trips, tables.payment_methods(spark, data_dir)).select(
        *T.TRIP_VIEW, "payment_method"
    )


def late_filed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips filed under a year other than their pickup date's."""
    return T.late_filed_trips(tables.trips(spark, data_dir))


def trips_in_busiest_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of its year's busiest week.

    Two passes: the first finds one week per year, the second extracts the
    trips with a semi join against that table. It is written first: planned
    from the trips, it would count as large and the trips would be shuffled.
    """
    trips = tables.trips(spark, data_dir)
    source = tables.table_path(data_dir, "trip_records")
    busiest = write_table(T.busiest_weeks(T.vendor_week_matrix(trips)), result_path(spark, "busiest_weeks", source))
    return T.trip_view(T.trips_in_weeks(trips, busiest))


# ---------------------------------------------------------------- weekly and yearly reports


def vendor_week_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, measured trips and distance per year, vendor code and week."""
    return _matrix(spark, data_dir)


def trips_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ISO week within each file year."""
    return T.weekly_counts(_matrix(spark, data_dir))


def active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weeks with trips in each year."""
    return T.active_weeks(_matrix(spark, data_dir))


def busiest_week_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week with the most trips in each year."""
    return T.busiest_weeks(_matrix(spark, data_dir))


def top_weeks_per_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest weeks of each year."""
    return T.top_weeks(_matrix(spark, data_dir), k)


def weekly_cumulative_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of trips through each year's weeks."""
    return T.weekly_cumulative(_matrix(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips, measured trips and distance per file year."""
    return T.yearly_totals(_matrix(spark, data_dir))


def distance_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured distance per registered vendor and year."""
    return T.distance_by_vendor(_matrix(spark, data_dir), tables.registry(spark, data_dir))


def trips_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured trips of every registered vendor in every year, zero-filled."""
    return T.trips_by_vendor(_stored_matrix(spark, data_dir), tables.registry(spark, data_dir))


def rank_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered vendor ranked within each year."""
    return T.rank_vendors(_stored_matrix(spark, data_dir), tables.registry(spark, data_dir))


def top_vendor_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top registered vendor of each year."""
    return T.top_vendors(_stored_matrix(spark, data_dir), tables.registry(spark, data_dir))


def top_vendor_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading registered vendor of each week."""
    return T.top_vendor_per_week(_matrix(spark, data_dir), tables.registry(spark, data_dir))


def vendor_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each registered vendor's measured trips."""
    return T.vendor_yearly_growth(_stored_matrix(spark, data_dir), tables.registry(spark, data_dir))


def vendor_share_in_busiest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vendors' trips and share in their year's busiest week."""
    return T.vendor_share_in_busiest_week(_stored_matrix(spark, data_dir), tables.registry(spark, data_dir))


def unregistered_vendor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per year of vendor codes missing from the registry."""
    return T.unregistered_vendor_trips(_matrix(spark, data_dir), tables.registry(spark, data_dir))


def vendor_trips_in_weeks(
    spark: SparkSession, data_dir: str, vendor_id: str | None = None, weeks: DataFrame | None = None
) -> DataFrame:
    """One vendor's trips in each requested (year, week).

    By default the weeks are each year's busiest week and the vendor is the
    vendor with the most measured trips over all years, among registered ones.
    """
    matrix = _stored_matrix(spark, data_dir)
    if weeks is None:
        weeks = T.busiest_weeks(matrix)
    if vendor_id is None:
        vendor_id = overall_top_vendor(matrix, tables.registry(spark, data_dir))
    return T.vendor_trips_in_weeks(matrix, vendor_id, weeks)


def overall_top_vendor(matrix: DataFrame, registry: DataFrame):
    """Code of the registered vendor with the most measured trips over all years.

    A scalar subquery: it is planned with the job and computed on the
    executors, never fetched to the driver.
    """
    totals = T.registered_trips(matrix, registry).groupBy("vendor_id").agg(F.sum("measured_trips").alias("n"))
    # Most trips first, then the smaller code.
    return totals.select(F.min_by("vendor_id", F.struct(-F.col("n"), F.col("vendor_id")))).scalar()


def top_vendor_trips_in_busiest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: the top vendor, the busiest week, and the vendor's trips in it."""
    return T.top_vendor_in_busiest_week(_stored_matrix(spark, data_dir), tables.registry(spark, data_dir))


def trip_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trip answers, written as a table, with vendor distances as a second table.

    The matrix is written once and both results are computed from the
    stored copy, so the trips are scanned a single time.
    """
    source = tables.table_path(data_dir, "trip_records")
    registry = tables.registry(spark, data_dir)
    matrix = write_table(_matrix(spark, data_dir), result_path(spark, "vendor_week_matrix", source))
    write_table(T.distance_by_vendor(matrix, registry), result_path(spark, "vendor_distance", source))
    return write_table(T.trip_analysis(matrix, registry), result_path(spark, "trip_year_answers", source))


def analyse_trip_files(
    spark: SparkSession,
    trips_path: str,
    registry_path: str,
    answers_out: str,
    distances_out: str,
    fmt: str = "json",
    year_pattern: str = YEAR_FOLDER,
) -> DataFrame:
    """Yearly trip job over trip files: answers and vendor distances as two tables.

    All yearly files are read in one scan with a declared schema, the year
    taken from each file's name. The pre-aggregate is written next to the
    answers and both results are computed from the stored copy, so the
    trips are scanned once. Returns the stored answers table.
    """
    trips = sources.read_trip_files(spark, trips_path, fmt, year_pattern)
    registry = sources.vendor_registry(sources.read_vendor_table(spark, registry_path))
    matrix = write_table(T.vendor_week_matrix(trips), f"{answers_out.rstrip('/')}_matrix")
    write_table(T.distance_by_vendor(matrix, registry), distances_out)
    return write_table(T.trip_analysis(matrix, registry), answers_out)


def payment_method_mix_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method mix of each registered vendor per year."""
    return T.payment_method_mix(
        tables.trips(spark, data_dir), tables.registry(spark, data_dir), tables.payment_methods(spark, data_dir)
    )


def trip_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each registered vendor took in per year and payment method, written as a table."""
    report = T.revenue(
        tables.trips(spark, data_dir), tables.registry(spark, data_dir), tables.payment_methods(spark, data_dir)
    )
    return write_table(report, result_path(spark, "trip_revenue", tables.table_path(data_dir, "trip_records")))


def weekly_trips_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips split by payment method."""
    return T.weekly_payment_methods(tables.trips(spark, data_dir), tables.payment_methods(spark, data_dir))


# ---------------------------------------------------------------- places and times


def _store(spark: SparkSession, name: str, source: str):
    """How a job of several passes keeps what it reads again: as a table of this run."""
    return lambda df: write_table(df, result_path(spark, name, source))


def vendor_peak_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips that each registered vendor had under way at once on each day, and when."""
    source = tables.table_path(data_dir, "trip_records")
    trips, registry = tables.trips(spark, data_dir), tables.registry(spark, data_dir)
    return timeline.peak_trips_by_day(trips, registry, _store(spark, "vendor_moments", source))


def pickup_hot_spots(spark: SparkSession, data_dir: str, most: int = 1000) -> DataFrame:
    """Trips per cell of a map whose cells are cut until none holds more than ``most``, written as a table."""
    source = tables.table_path(data_dir, "trip_records")
    spots = places.hot_spots(tables.trips(spark, data_dir), most, _store(spark, "pickup_cells", source))
    return write_table(spots, result_path(spark, "pickup_hot_spots", source))


def vendor_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2021, 10, 4), weeks: int = 12
) -> DataFrame:
    """Each vendor's trips per week of the coming quarter as forecast from the weeks before, and as they came.

    The forecast is written as a table, and next to it its error and that of repeating last year.
    """
    source = tables.table_path(data_dir, "trip_records")
    demand = forecast.vendor_demand(tables.trips(spark, data_dir), tables.registry(spark, data_dir), start, weeks)
    stored = write_table(demand, result_path(spark, "vendor_demand_forecast", source))
    write_table(forecast.demand_forecast_quality(stored), result_path(spark, "vendor_demand_quality", source))
    return stored.drop("last_year")


def shareable_trips_by_month(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """How many trips of each month could have shared a cab with another one."""
    source = tables.table_path(data_dir, "trip_records")
    return sharing.shareable_by_month(tables.trips(spark, data_dir), _store(spark, "placed_trips", source), minutes)


def commonest_trip_routes(spark: SparkSession, data_dir: str, most: int = 100) -> DataFrame:
    """The commonest routes between small areas in each year, and what they brought in."""
    return places.commonest_routes(tables.trips(spark, data_dir), most)


# ---------------------------------------------------------------- quality and sketches


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per file year, written as a table."""
    source = tables.table_path(data_dir, "trip_records")
    report = quality.trip_quality_report(
        tables.raw_trips(spark, data_dir), tables.registry(spark, data_dir), tables.payment_methods(spark, data_dir)
    )
    return write_table(report, result_path(spark, "trip_quality", source))


def trip_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated trip rows per source file."""
    return quality.trip_duplicate_report(tables.raw_trips(spark, data_dir))


def approx_distinct_trips_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct rows per file year."""
    return quality.approx_distinct_trips(tables.trips(spark, data_dir))


def approx_distinct_vendors_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vendor codes per week."""
    return quality.approx_vendors_per_week(tables.trips(spark, data_dir))


def approx_distance_percentiles_by_vendor_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance percentiles per registered vendor and year."""
    return sketches.distance_percentiles_by_vendor_year(tables.trips(spark, data_dir), tables.registry(spark, data_dir))


def trip_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured trips outside each vendor-year's 1st-99th percentile distance fences."""
    measured = T.registered_trips(T.measured_trips(tables.trips(spark, data_dir)), tables.registry(spark, data_dir))
    # Written first, the fences have a known small size and the trips need no shuffle to meet them.
    out = result_path(spark, "distance_fences", tables.table_path(data_dir, "trip_records"))
    return sketches.distance_outliers(measured, write_table(sketches.distance_fences(measured), out))


# ---------------------------------------------------------------- curated table


CURATED_COLUMNS = (*T.TRIP_VIEW, "pickup_date", "registered", "vendor_name", "payment_method")


def curate_trips(trips: DataFrame, registry: DataFrame, methods: DataFrame) -> DataFrame:
    """Typed, enriched trips: registration, vendor name and payment method."""
    enriched = T.with_payment_method(T.with_registration(trips, registry), methods)
    return enriched.select(*CURATED_COLUMNS)


def build_curated_table(spark: SparkSession, trips_path: str, registry_path: str, codes_path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """ETL: raw trip files into a table partitioned by year.

    Run again with the same ``out``, it replaces the partitions of the years
    present in the input instead of appending a second copy; other years are
    left as they are.
    """
    trips = sources.read_trip_files(spark, trips_path, fmt)
    registry = sources.vendor_registry(sources.read_vendor_table(spark, registry_path))
    methods = sources.payment_methods(sources.read_payment_table(spark, codes_path))
    return replace_partitions(curate_trips(trips, registry, methods), out, ("year",)).select(*CURATED_COLUMNS)


def trip_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated trips table and return it as stored."""
    trips_path = tables.table_path(data_dir, "trip_records")
    out = result_path(spark, "trips_curated", trips_path)
    return build_curated_table(
        spark,
        trips_path,
        tables.table_path(data_dir, "vendor_registry"),
        tables.table_path(data_dir, "payment_codes"),
        out,
    )
