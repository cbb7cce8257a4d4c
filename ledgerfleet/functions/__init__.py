"""Column expressions shared by the jobs; all built-in Spark functions."""

from ledgerfleet.functions.text import (
    MISSING_TOKENS,
    is_missing,
    missing_as_null,
    parse_decimal,
)
from ledgerfleet.functions.calendar import (
    DAY_SECONDS,
    YEAR_FOLDER,
    YEAR_SUFFIX,
    file_year,
    iso_week,
    second_date,
    second_text,
    written_date,
    written_second,
    written_timestamp_utc,
)

__all__ = [
    "DAY_SECONDS",
    "YEAR_FOLDER",
    "YEAR_SUFFIX",
    "MISSING_TOKENS",
    "is_missing",
    "missing_as_null",
    "parse_decimal",
    "file_year",
    "iso_week",
    "second_date",
    "second_text",
    "written_date",
    "written_second",
    "written_timestamp_utc",
]
