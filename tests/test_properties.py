"""Laws that hold for any input: score bounds, count identities, repartition invariance.

Inputs are generated (made up) by hypothesis; few examples are drawn because
each one runs Spark jobs.
"""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerfleet.operators import loans as L
from ledgerfleet.operators import trips as T
from ledgerfleet.sources import LEDGER_SCHEMA, TRIP_RECORD_SCHEMA, typed_loans, vendor_registry, with_trip_calendar

LEDGER_FIELDS = [f.name for f in LEDGER_SCHEMA.fields][1:]
TRIP_FIELDS = TRIP_RECORD_SCHEMA.fieldNames()

numbers = st.one_of(
    st.none(),
    st.sampled_from(["NA", "abc", "", " ", "1.234,5", "-"]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: f"{x:.4f}".replace(".", ",")),
    st.integers(min_value=0, max_value=2000).map(str),
)
ledger_rows = st.lists(
    st.fixed_dictionaries({"days_late": numbers, "company_debt": numbers, "total_due": numbers, "outstanding": numbers}),
    min_size=1,
    max_size=40,
)
dates = st.one_of(
    st.dates(min_value=datetime.date(2018, 1, 1), max_value=datetime.date(2021, 12, 31)).map(
        lambda d: d.isoformat() + "T10:00:00Z"
    ),
    st.sampled_from(["N/A", None, "2019-02-30", "31/12/2019 23:59"]),
)
trip_rows = st.lists(
    st.tuples(
        st.sampled_from([2018, 2019, 2020]),
        st.sampled_from(["AA", "BB", "aa", "AA ", None, "ZZ"]),
        dates,
        st.one_of(st.none(), st.floats(min_value=-5, max_value=50, allow_nan=False)),
    ),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def make_loans(spark, rows):
    data = []
    for i, row in enumerate(rows):
        record = dict.fromkeys(LEDGER_FIELDS)
        record.update(row)
        data.append((i, *[record[f] for f in LEDGER_FIELDS]))
    return typed_loans(spark.createDataFrame(data, LEDGER_SCHEMA))


def make_trips(spark, rows):
    data = []
    for i, (year, vendor, pickup, distance) in enumerate(rows):
        record = dict.fromkeys(TRIP_FIELDS)
        record.update(source_file=f"rides/{year}/b{i % 2}.jsonl", vendor_id=vendor, pickup_datetime=pickup, trip_distance=distance)
        data.append(tuple(record[f] for f in TRIP_FIELDS))
    return with_trip_calendar(spark.createDataFrame(data, TRIP_RECORD_SCHEMA))


@SETTINGS
@given(rows=ledger_rows)
def test_scores_stay_in_range_and_reclassification_keeps_totals(spark, rows):
    loans = make_loans(spark, rows)
    scores = [r.new_score for r in L.score_report(loans).collect()]
    assert all(s is None or 0 <= s <= 1000 for s in scores)
    r = L.reclassify_by_loss(loans).first()
    assert r.bad_before + r.good_before == r.bad_after + r.good_after


@SETTINGS
@given(rows=trip_rows)
def test_trip_count_identities(spark, rows):
    trips = make_trips(spark, rows)
    registry = vendor_registry(spark.createDataFrame([("AA", "A"), ("BB", None)], "vendor_id string, name string"))
    matrix = T.vendor_week_matrix(trips)
    weekly = T.weekly_counts(matrix).collect()
    with_week = trips.filter(F.col("week").isNotNull()).count()
    assert sum(r.trip_count for r in weekly) == with_week
    answers = T.trip_analysis(matrix, registry).collect()
    for a in answers:
        if a.busiest_week is not None:
            assert a.top_vendor_week_trips <= a.busiest_week_trips
    years = {r.year for r in trips.select("year").collect()}
    assert {a.year for a in answers} == years


@SETTINGS
@given(rows=trip_rows)
def test_results_do_not_depend_on_partitioning(spark, rows):
    trips = make_trips(spark, rows)
    registry = vendor_registry(spark.createDataFrame([("AA", "A"), ("BB", "B")], "vendor_id string, name string"))
    one = T.rank_vendors(T.vendor_week_matrix(trips.coalesce(1)), registry)
    many = T.rank_vendors(T.vendor_week_matrix(trips.repartition(7)), registry)
    key = ["year", "vendor_id", "rank", "trip_count"]
    assert sorted(map(tuple, one.select(*key).collect())) == sorted(map(tuple, many.select(*key).collect()))
