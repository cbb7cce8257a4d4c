"""Calendar fields derived from date-times and file names as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written at the start of the text, followed by nothing, 'T' or a space.
_DATE_PREFIX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ]|\z)"

# A full date-time: date, 'T' or space, time with optional fraction, then an
# optional UTC offset (+hh:mm, -hh:mm or Z).
_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

_OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# A date and a time to the second at the start of the text.
_CLOCK_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"

DAY_SECONDS = 86_400

# The year of a trip file: the four digits after 'rides/' in its path, or those
# that end its name.
YEAR_FOLDER = r"rides/([0-9]{4})"
YEAR_SUFFIX = r"-([0-9]{4})\.json\z"


def written_date(c: Column) -> Column:
    """The calendar date written at the start of ``c`` as yyyy-mm-dd.

    Month and day may have one digit. Whatever follows a 'T' or a space (a
    time, a UTC offset) is ignored, so the date is the one written, not the
    one in the session time zone. Text that does not start with a real
    calendar date gives NULL.
    """
    # Once the pattern has checked the layout, Spark's own string-to-date
    # cast reads the leading date, ignores what follows 'T' or a space, and
    # gives NULL for impossible dates such as 2019-02-30.
    return F.when(c.rlike(_DATE_PREFIX), c.try_cast("date"))


def written_second(c: Column) -> Column:
    """The date and time written at the start of ``c``, as whole seconds since 1970-01-01 00:00:00.

    The layout is yyyy-mm-dd, 'T' or a space, and hh:mm:ss. What follows, a
    fraction or a UTC offset, is ignored: the second is the one that the clock
    showed. Other text, impossible dates and times included, gives NULL.
    """
    clock = F.concat(F.substring(c, 1, 19), F.lit("Z"))
    return F.when(c.rlike(_CLOCK_PREFIX), F.unix_seconds(clock.try_cast("timestamp")))


def second_date(second: Column) -> Column:
    """The date of a second counted as in ``written_second``."""
    return F.date_from_unix_date(F.floor(second / DAY_SECONDS).cast("int"))


def second_text(second: Column) -> Column:
    """'yyyy-mm-dd hh:mm:ss' of a second counted as in ``written_second``, whatever the session's time zone."""
    of_day = F.pmod(second, F.lit(DAY_SECONDS))
    parts = (F.floor(of_day / 3600), F.floor(of_day % 3600 / 60), of_day % 60)
    clock = F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))
    return F.concat_ws(" ", second_date(second).cast("string"), clock)


def iso_week(date: Column) -> Column:
    """ISO-8601 week number (1-53) of a date; NULL with the date."""
    return F.weekofyear(date)


def file_year(path: Column, pattern: str = YEAR_FOLDER) -> Column:
    """The year a trip file is filed under: what the pattern's first group finds in its path, NULL without a match."""
    digits = F.regexp_extract(path, pattern, 1)
    return F.when(digits != "", digits.cast("int"))


def written_timestamp_utc(c: Column) -> Column:
    """An instant from 'yyyy-mm-dd[T ]hh:mm:ss[.f][offset]'; no offset means UTC.

    Anything else, including impossible dates and times, gives NULL. The
    layout is checked by one pattern; Spark's string-to-timestamp cast then
    reads the value, with 'Z' appended when no offset is written so that the
    session time zone never applies.
    """
    has_offset = c.rlike(_OFFSET_SUFFIX)
    text = F.when(has_offset, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(_TIMESTAMP), text.try_cast("timestamp"))
