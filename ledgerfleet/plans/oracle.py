"""Reference SQL stating what a query returns, for checking results with DuckDB.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables registered
as views under their table names (``loan_ledger``, ``trip_records``,
``vendor_registry``, ``payment_codes``). The files start from shared
definitions - typed loans, trips with calendar fields, the vendor registry
and the payment methods - written here once and substituted for the
``{loans}``, ``{trips}``, ``{registry}`` and ``{methods}`` placeholders.
The tests run a query and its SQL over the same data and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

from ledgerfleet.functions.text import DECIMAL_PATTERN, MISSING_TOKENS
from ledgerfleet.sources.schemas import LEDGER_FIELDS, LEDGER_NUMERIC_FIELDS, LEDGER_TEXT_FIELDS

SQL_DIR = Path(__file__).with_name("sql")

# The pattern without its anchors: the SQL matches whole texts.
_DECIMAL = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _number(c: str) -> str:
    text = f"replace(trim(CAST({c} AS VARCHAR)), ',', '.')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') "
        f"AND abs({value}) < 'inf'::DOUBLE THEN {value} END"
    )


_BLANK = " AND ".join(_missing(c) for c in LEDGER_FIELDS)

LOANS = (
    "loans AS (SELECT row_index, "
    + ", ".join(f"{_number(c)} AS {c}" for c in LEDGER_NUMERIC_FIELDS)
    + ", "
    + ", ".join(f"CASE WHEN NOT {_missing(c)} THEN {c} END AS {c}" for c in LEDGER_TEXT_FIELDS)
    + f" FROM loan_ledger WHERE NOT ({_BLANK}))"
)

# Every ledger row, numbers parsed (blank lines included).
LOANS_ALL = "SELECT row_index, " + ", ".join(f"{_number(c)} AS {c}" for c in LEDGER_NUMERIC_FIELDS) + " FROM loan_ledger"

BLANK_ROWS = f"SELECT * FROM loan_ledger WHERE {_BLANK}"

# Loans with bad, loss, raw_score and new_score under the default weights.
RISK = """risk AS (
  SELECT *,
    CASE WHEN bad IS NULL OR loss IS NULL THEN NULL
         WHEN company_debt IS NULL THEN 0
         ELSE CAST(trunc(least(1000.0, greatest(0.0, raw_score))) AS INTEGER) END AS new_score
  FROM (
    SELECT *, 0.55 * days_late + 0.12 * company_debt + 3.3 * loss AS raw_score
    FROM (
      SELECT *,
        CASE WHEN days_late IS NULL THEN NULL WHEN trunc(days_late) > 180 THEN 1 ELSE 0 END AS bad,
        CASE WHEN days_late > 180 THEN loss_delinquent ELSE 0 END AS loss
      FROM (
        SELECT *, TRY_CAST(round_even(outstanding / nullif(total_due, 0), 0) AS INTEGER) AS loss_delinquent
        FROM loans
      )
    )
  )
)"""

_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ]|$)"


def _written_date(c: str) -> str:
    parts = [f"regexp_extract({c}, '{_DATE}', {i})" for i in (1, 2, 3)]
    text = f"{parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0')"
    return f"CASE WHEN regexp_matches({c}, '{_DATE}') THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"


TRIPS = (
    "trips AS (SELECT CAST(nullif(regexp_extract(source_file, 'rides/([0-9]{4})', 1), '') AS INTEGER) AS year, "
    "pickup_date, CAST(weekofyear(pickup_date) AS INTEGER) AS week, t.* EXCLUDE (pickup_date) FROM ("
    f"SELECT *, {_written_date('pickup_datetime')} AS pickup_date FROM trip_records) t)"
)

REGISTRY = (
    "registry AS (SELECT vendor_id, min(name) AS vendor_name, count(*) AS registry_rows "
    "FROM vendor_registry GROUP BY vendor_id)"
)

METHODS = (
    "methods AS (SELECT payment_type, payment_lookup AS payment_method FROM payment_codes "
    "WHERE payment_type <> 'payment_type' AND NOT regexp_full_match(payment_type, '[0-9]+'))"
)

_FEED_TEXT = ("vendor_id", "pickup_datetime", "dropoff_datetime", "payment_type")
_FEED_NUMBERS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
_FEED_FIELDS = _FEED_TEXT + ("passenger_count",) + _FEED_NUMBERS
_PLAIN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _feed_number(name: str) -> str:
    kind = f"json_type(line, '$.{name}')"
    text = f"json_extract_string(line, '$.{name}')"
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({text} AS DOUBLE) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '{_PLAIN}') THEN CAST({text} AS DOUBLE) END"
    )


# Every feed line with its kind (trip, no_trip, malformed), parsed fields and
# status (copy when the same trip text has a smaller offset).
FEED_LINES = (
    "feed_lines AS (SELECT *, CASE WHEN kind <> 'trip' THEN kind "
    "WHEN feed_offset = min(feed_offset) OVER (PARTITION BY kind, line) THEN 'trip' ELSE 'copy' END AS status "
    "FROM (SELECT feed_offset, arrived_at, line, CAST(length(line) AS INTEGER) AS line_length, "
    "CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'malformed' "
    "WHEN " + " OR ".join(f"json_exists(line, '$.{n}')" for n in _FEED_FIELDS) + " THEN 'trip' ELSE 'no_trip' END AS kind "
    "FROM trip_feed))"
)

FEED_TRIPS = (
    "feed_trips AS (SELECT *, CAST(year(pickup_date) AS INTEGER) AS year, CAST(weekofyear(pickup_date) AS INTEGER) AS week "
    "FROM (SELECT feed_offset, arrived_at, "
    + ", ".join(
        f"CASE WHEN json_type(line, '$.{n}') = 'VARCHAR' THEN json_extract_string(line, '$.{n}') END AS {n}"
        for n in _FEED_TEXT
    )
    + ", CASE WHEN floor(pc) = pc THEN TRY_CAST(pc AS BIGINT) END AS passenger_count, "
    + ", ".join(f"{_feed_number(n)} AS {n}" for n in _FEED_NUMBERS)
    + f", {_written_date('pickup_datetime_raw')} AS pickup_date "
    "FROM (SELECT *, " + _feed_number("passenger_count") + " AS pc, "
    "CASE WHEN json_type(line, '$.pickup_datetime') = 'VARCHAR' THEN json_extract_string(line, '$.pickup_datetime') END "
    "AS pickup_datetime_raw FROM feed_lines WHERE status = 'trip')))"
)

# The same lines of the feed that was delivered as files, line_id for feed_offset.
FEED_FILE_LINES = FEED_LINES.replace("FROM trip_feed)", "FROM (SELECT line_id AS feed_offset, * FROM trip_feed_files))")

SEASONED_LOANS = LOANS.replace("FROM loan_ledger", "FROM seasoned_loans")


def _second(c: str) -> str:
    clock = f"TRY_CAST(replace(substr({c}, 1, 19), 'T', ' ') AS TIMESTAMP)"
    layout = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"CASE WHEN regexp_matches({c}, '{layout}') THEN CAST(epoch({clock}) AS BIGINT) END"


def _position(*coordinates: str) -> str:
    finite = " AND ".join(f"isfinite({c})" for c in coordinates)
    return f"({finite} AND NOT ({' AND '.join(f'{c} = 0' for c in coordinates)}))"


_PARTS = {
    "feed_lines": FEED_LINES,
    "feed_file_lines": FEED_FILE_LINES,
    "seasoned_loans": SEASONED_LOANS,
    "pickup_second": _second("pickup_datetime"),
    "dropoff_second": _second("dropoff_datetime"),
    "has_pickup_position": _position("pickup_longitude", "pickup_latitude"),
    "has_dropoff_position": _position("dropoff_longitude", "dropoff_latitude"),
    "feed_trips": FEED_TRIPS,
    "loans_all": LOANS_ALL,
    "loans": LOANS,
    "risk": RISK,
    "trips": TRIPS,
    "registry": REGISTRY,
    "methods": METHODS,
    "blank_rows": BLANK_ROWS,
    "missing_v": _missing("v"),
    "number_v": _number("v"),
}


def render(text: str) -> str:
    """Substitute the shared definitions into a query's SQL text."""
    for name, body in _PARTS.items():
        text = text.replace("{" + name + "}", body)
    return text


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query with a reference statement."""
    return {p.stem: render(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
