"""Text cleaning expressions for fields that arrive as raw text.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" in the loan ledger, besides SQL NULL.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "#N/A", "<NA>")

# A plain decimal number: optional sign, digits with at most one dot, optional
# exponent. Thousands separators are never guessed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INFINITY = float("inf")


def is_missing(c: Column) -> Column:
    """True when the field is NULL or one of ``MISSING_TOKENS`` exactly."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def missing_as_null(c: Column) -> Column:
    """The value unchanged, or NULL when it is a missing-value token."""
    return F.when(~is_missing(c), c)


def parse_decimal(c: Column) -> Column:
    """Parse a decimal-comma or decimal-point number into a double.

    Surrounding spaces are trimmed and every comma becomes a dot, so
    ``'3,25'`` is 3.25 and ``'181.5'`` is 181.5. Anything that is not a plain
    number afterwards (``'1.234,5'``, ``'abc'``, ``'-'``, missing tokens)
    gives NULL. The result is never NaN or infinite: an exponent that
    overflows a double gives NULL too. Numeric input is accepted as well.
    """
    text = F.translate(F.trim(c.cast("string")), ",", ".")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INFINITY), value)
