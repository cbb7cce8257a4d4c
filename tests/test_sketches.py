"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import random

from ledgerfleet.operators import quality, sketches
from ledgerfleet.operators.trips import registered_trips
from ledgerfleet.sources import LEDGER_SCHEMA, TRIP_RECORD_SCHEMA, typed_loans, vendor_registry, with_trip_calendar


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_principal_quartiles_are_values_of_the_group_near_the_exact_rank(spark):
    rng = random.Random(1)
    fields = [f.name for f in LEDGER_SCHEMA.fields][1:]
    rows = []
    for i in range(3000):
        rec = dict.fromkeys(fields)
        rec["principal"] = str(round(rng.lognormvariate(8, 1), 2)).replace(".", ",")
        rec["segment"] = rng.choice(["Retail", " retail", "SOFTWARE ", None])
        rows.append((i, *[rec[f] for f in fields]))
    loans = typed_loans(spark.createDataFrame(rows, LEDGER_SCHEMA))
    exact = {}
    for r in loans.select("segment", "principal").collect():
        key = None if r.segment is None else r.segment.strip().lower()
        exact.setdefault(key, []).append(r.principal)
    out = sketches.principal_quartiles_by_segment(loans).collect()
    assert {r.segment for r in out} == set(exact)
    for r in out:
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(exact[r.segment], q, v)


def test_distinct_estimates_within_bounds(spark):
    rng = random.Random(2)
    fields = TRIP_RECORD_SCHEMA.fieldNames()
    base = []
    for i in range(4000):
        rec = dict.fromkeys(fields)
        rec.update(source_file=f"rides/{2018 + i % 3}/b.jsonl", vendor_id=f"V{rng.randint(0, 60)}",
                   pickup_datetime=f"2019-0{1 + i % 9}-0{1 + i % 7}", trip_distance=float(i))
        base.append(tuple(rec[f] for f in fields))
    rows = base + base[:900]  # repeated rows
    trips = with_trip_calendar(spark.createDataFrame(rows, TRIP_RECORD_SCHEMA))
    est = {r.year: (r.rows, r.distinct_trips) for r in quality.approx_distinct_trips(trips).collect()}
    exact_rows = {}
    exact_distinct = {}
    for r in rows:
        y = int(r[0].split("/")[1])
        exact_rows[y] = exact_rows.get(y, 0) + 1
        exact_distinct.setdefault(y, set()).add(r)
    for y, (n, d) in est.items():
        assert n == exact_rows[y]
        assert abs(d - len(exact_distinct[y])) <= 0.02 * len(exact_distinct[y])
    vendors = quality.approx_vendors_per_week(trips).collect()
    truth = {}
    for r in trips.select("year", "week", "vendor_id").collect():
        if r.week is not None:
            truth.setdefault((r.year, r.week), set()).add(r.vendor_id)
    for r in vendors:
        exact = len(truth[(r.year, r.week)])
        assert abs(r.vendors - exact) <= 0.05 * exact


def test_distance_outliers_flag_trips_outside_the_fences(spark):
    fields = TRIP_RECORD_SCHEMA.fieldNames()
    distances = [float(d) for d in range(1, 101)] + [5000.0, -3.0]  # two absurd distances, made up
    rows = []
    for i, d in enumerate(distances):
        rec = dict.fromkeys(fields)
        rec.update(source_file="rides/2019/b.jsonl", vendor_id="AA", pickup_datetime="2019-03-04", trip_distance=d)
        rows.append(tuple(rec[f] for f in fields))
    trips = with_trip_calendar(spark.createDataFrame(rows, TRIP_RECORD_SCHEMA))
    registry = vendor_registry(spark.createDataFrame([("AA", "A")], "vendor_id string, name string"))
    measured = registered_trips(trips, registry)
    r = sketches.distance_outliers(measured, sketches.distance_fences(measured)).first()
    flagged = [d for d in distances if d < r.low_fence or d > r.high_fence]
    assert r.measured_trips == len(distances)
    assert r.outlier_trips == len(flagged) >= 2
    assert 5000.0 in flagged and -3.0 in flagged
    assert r.inlier_distance == sum(d for d in distances if d not in flagged)
