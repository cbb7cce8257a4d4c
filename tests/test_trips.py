"""Trip operators on small trip tables built here: ties, idle vendors, odd codes.

Every trip and vendor in this module is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerfleet.operators import quality
from ledgerfleet.operators import trips as T
from ledgerfleet.sources import TRIP_RECORD_SCHEMA, payment_methods, vendor_registry, with_trip_calendar

FIELDS = TRIP_RECORD_SCHEMA.fieldNames()


def trips_table(spark, rows):
    """Raw trip rows from (file year, vendor, pickup, distance[, payment]) tuples."""
    data = []
    for i, row in enumerate(rows):
        year, vendor, pickup, distance, *rest = row
        record = dict.fromkeys(FIELDS)
        record.update(
            source_file=f"rides/{year}/batch-{i % 3:05d}.jsonl",
            vendor_id=vendor,
            pickup_datetime=pickup,
            trip_distance=distance,
            payment_type=rest[0] if rest else None,
        )
        data.append(tuple(record[f] for f in FIELDS))
    return spark.createDataFrame(data, TRIP_RECORD_SCHEMA)


def registry_table(spark, rows):
    full = [(v, n, None, None, None, None, None, None, "Yes") for v, n in rows]
    return vendor_registry(
        spark.createDataFrame(full, "vendor_id string, name string, address string, city string, state string, "
                              "zip string, country string, contact string, current string")
    )


def test_registry_takes_smallest_name_and_counts_rows(spark):
    reg = registry_table(spark, [("AB", "Zed"), ("AB", "Alpha"), ("CD", None), ("ab", "Lower")])
    rows = {r.vendor_id: (r.vendor_name, r.registry_rows) for r in reg.collect()}
    assert rows == {"AB": ("Alpha", 2), "CD": (None, 1), "ab": ("Lower", 1)}


def test_top_vendor_ties_and_idle_years(spark):
    raw = trips_table(
        spark,
        [
            (2019, "AA", "2019-03-04T10:00:00Z", 1.0),
            (2019, "BB", "2019-03-04T11:00:00Z", 2.0),  # same count, longer distance: BB wins
            (2019, "CC", "2019-03-05T11:00:00Z", None),  # unmeasured trips do not count
            (2019, "CC", "2019-03-05T12:00:00Z", None),
            (2019, "zz", "2019-03-05T12:00:00Z", 5.0),  # unregistered
            (2020, None, "2020-01-01T00:00:00Z", 3.0),  # 2020 has no registered trip at all
            (2021, "AA", "2021-06-01", 1.0),
            (2021, "DD", "2021-06-01", 1.0),  # full tie: name decides
        ],
    )
    reg = registry_table(spark, [("AA", "Beta"), ("BB", "Gamma"), ("CC", "Alpha"), ("DD", "Alpha")])
    matrix = T.vendor_week_matrix(with_trip_calendar(raw))
    top = {r.year: (r.vendor_id, r.trip_count, r.total_distance) for r in T.top_vendors(matrix, reg).collect()}
    # 2020: every vendor idle, so the first by name (Alpha: CC before DD by code) wins with 0 trips.
    assert top == {2019: ("BB", 1, 2.0), 2020: ("CC", 0, None), 2021: ("DD", 1, 1.0)}
    ranks = T.rank_vendors(matrix, reg).filter("year = 2019").orderBy("rank").collect()
    assert [r.vendor_id for r in ranks] == ["BB", "AA", "CC", "DD"]
    counts = {(r.year, r.vendor_id): r.trip_count for r in T.trips_by_vendor(matrix, reg).collect()}
    assert len(counts) == 12 and counts[(2019, "CC")] == 0


def test_busiest_week_and_flagship(spark):
    raw = trips_table(
        spark,
        [
            (2019, "AA", "2019-01-07T10:00:00Z", 1.0),  # week 2
            (2019, "BB", "2019-01-08T10:00:00Z", 1.0),  # week 2
            (2019, "BB", "2019-01-01T10:00:00Z", 1.0),  # week 1
            (2019, "BB", "2019-12-31T10:00:00Z", 1.0),  # week 1 of the 2019 file
            (2019, "BB", "junk", 1.0),  # no week
            (2019, "AA", "2019-01-02", None),  # week 1, unmeasured
        ],
    )
    reg = registry_table(spark, [("AA", "A"), ("BB", "B")])
    matrix = T.vendor_week_matrix(with_trip_calendar(raw))
    busiest = T.busiest_weeks(matrix).collect()
    assert [(r.year, r.week, r.trip_count) for r in busiest] == [(2019, 1, 3)]
    flagship = T.top_vendor_in_busiest_week(matrix, reg).collect()
    assert [(r.vendor_id, r.week, r.trip_count) for r in flagship] == [("BB", 1, 2)]
    answers = T.trip_analysis(matrix, reg).first()
    assert answers.top_vendor_week_trips <= answers.busiest_week_trips
    weekly = T.weekly_counts(matrix).collect()
    assert sum(r.trip_count for r in weekly) == 5


def test_payment_lookup_is_exact_and_never_repeats_trips(spark):
    codes = spark.createDataFrame(
        [("payment_type", "payment_lookup"), ("CA", "Cash"), ("Ca", "Cash"), ("FREE ", "No Charge"), ("1234", "Reserved")],
        "payment_type string, payment_lookup string",
    )
    methods = payment_methods(codes)
    raw = trips_table(
        spark,
        [(2019, "AA", "2019-01-07", 1.0, p) for p in ["CA", "Ca", "ca", "FREE ", "FREE", "???", "", None, "1234"]],
    )
    out = T.with_payment_method(with_trip_calendar(raw), methods).orderBy("source_file").collect()
    got = sorted(("<null>" if r.payment_type is None else r.payment_type, r.payment_method) for r in out)
    assert len(out) == 9
    assert dict(got) == {
        "CA": "Cash", "Ca": "Cash", "ca": None, "FREE ": "No Charge", "FREE": None,
        "???": None, "": None, "<null>": None, "1234": None,
    }


def test_duplicate_report_counts_copies_per_file(spark):
    rows = [(2019, "AA", "2019-01-07", 1.0)] * 3 + [(2019, None, None, None)] * 2
    raw = trips_table(spark, rows)
    # batch file = row index mod 3: rows 0 and 3 share a file, so do 1 and 4.
    report = {r.source_file: (r.rows, r.distinct_rows, r.extra_copies) for r in quality.trip_duplicate_report(raw).collect()}
    assert sum(v[0] for v in report.values()) == 5
    assert report["rides/2019/batch-00000.jsonl"] == (2, 2, 0)
    same_file = raw.filter("vendor_id = 'AA'").withColumn("source_file", F.lit("rides/2019/a.jsonl"))
    assert [tuple(r) for r in quality.trip_duplicate_report(same_file).select("rows", "distinct_rows", "extra_copies").collect()] == [(3, 1, 2)]


def test_growth_uses_the_previous_calendar_year(spark):
    raw = trips_table(
        spark,
        [(2018, "AA", "2018-01-07", 1.0), (2018, "AA", "2018-01-08", 1.0), (2020, "AA", "2020-01-07", 1.0),
         (2021, "AA", "2021-01-07", 1.0), (2021, "AA", "2021-01-08", 1.0), (2021, "AA", "2021-01-09", 1.0)],
    )
    reg = registry_table(spark, [("AA", "A")])
    growth = {r.year: (r.prev_trip_count, r.growth) for r in T.vendor_yearly_growth(T.vendor_week_matrix(with_trip_calendar(raw)), reg).collect()}
    assert growth == {2018: (None, None), 2020: (None, None), 2021: (1, 2.0)}


def test_ties_between_vendors_do_not_depend_on_the_order_of_addition(spark):
    # Added up in these orders, the distances differ in their last digit.
    rows = [(2019, "ZZ", "2019-01-07", d) for d in (0.1, 0.2, 0.3)] + [(2019, "AA", "2019-01-07", d) for d in (0.3, 0.2, 0.1)]
    trips = with_trip_calendar(trips_table(spark, rows).coalesce(1))
    registry = registry_table(spark, [("ZZ", "Zed"), ("AA", "Alpha")])
    assert [r.vendor_name for r in T.top_vendors(T.vendor_week_matrix(trips), registry).collect()] == ["Alpha"]


def test_empty_vendor_codes_count_as_codes(spark):
    trips = with_trip_calendar(trips_table(spark, [(2019, v, "2019-01-07", 1.0) for v in ("", "a", "b", None)]))
    assert [r.vendors for r in quality.approx_vendors_per_week(trips).collect()] == [3]
