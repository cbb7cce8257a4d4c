"""Trip record readers.

The trips of all years are read in one scan. The year of a trip is the year
of the file it was filed in (late trips of December can sit in the next
year's file), and its week is the ISO week of the pickup date as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfleet.functions import YEAR_FOLDER, file_year, iso_week, written_date
from ledgerfleet.sources.schemas import TRIP_JSON_SCHEMA, TRIP_RECORD_SCHEMA

SOURCE_COLUMNS = tuple(f.name for f in TRIP_RECORD_SCHEMA.fields)


def read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Trip lines already parsed into a Parquet table with ``source_file``."""
    return spark.read.schema(TRIP_RECORD_SCHEMA).parquet(path)


def read_trip_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Yearly JSON Lines trip files, all read in one scan with a declared schema.

    ``source_file`` is the path of the file each line came from, taken from
    the scan's file metadata, so the year can be derived per row.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.schema(TRIP_JSON_SCHEMA).option("mode", "PERMISSIVE").json(list(paths))
    return raw.select(F.col("_metadata.file_path").alias("source_file"), *TRIP_JSON_SCHEMA.fieldNames())


def with_trip_calendar(raw: DataFrame, year_pattern: str = YEAR_FOLDER) -> DataFrame:
    """Add ``year`` (from the file name), ``pickup_date`` and ISO ``week``.

    The week is not moved into its ISO week-year: a 2019-12-31 pickup filed
    in a 2019 file is year 2019, week 1.
    """
    pickup_date = written_date(F.col("pickup_datetime"))
    return raw.select(
        file_year(F.col("source_file"), year_pattern).alias("year"),
        pickup_date.alias("pickup_date"),
        iso_week(pickup_date).alias("week"),
        *SOURCE_COLUMNS,
    )


def read_trip_files(
    spark: SparkSession, path: str, fmt: str = "parquet", year_pattern: str = YEAR_FOLDER
) -> DataFrame:
    """Trips with calendar fields, from a Parquet table or JSON Lines files.

    ``year_pattern`` finds the year in a file's path by its first group; trips
    of files that it does not match have no year.
    """
    raw = read_trip_records(spark, path) if fmt == "parquet" else read_trip_json(spark, path)
    return with_trip_calendar(raw, year_pattern)
