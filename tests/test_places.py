"""Places and times of trips against brute force, on small crowded data made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerfleet.operators.places import hot_spots
from ledgerfleet.operators.sharing import TILE, _reached, shareable_by_month
from ledgerfleet.operators.timeline import nearest_trips, peak_trips_by_day
from ledgerfleet.sources.schemas import TRIP_RECORD_SCHEMA


def keep(df):
    return df.cache()


def trip_rows(spark, rows: list[dict]):
    names = TRIP_RECORD_SCHEMA.fieldNames()
    raw = spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], TRIP_RECORD_SCHEMA)
    return raw.selectExpr("2019 as year", "*")


def clock(second: int) -> str:
    return f"2019-01-31T{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}-05:00"


@pytest.mark.parametrize("crowded_trips", [1000, 5])
def test_shareable_trips_are_those_with_a_near_partner(spark, crowded_trips):
    chance = random.Random(3)
    step = 1 / 512
    rows = []
    for _ in range(500):
        hot = chance.random() < 0.3  # a third of all trips begin and end in one place
        spread = 3 if hot else 16
        x, y, u, v = (base + step * chance.randrange(spread) for base in (-74, 40, -73.9, 40.1))
        second = 23 * 3600 + chance.randrange(3600)
        rows.append(
            {"pickup_datetime": clock(second), "pickup_longitude": x, "pickup_latitude": y, "dropoff_longitude": u, "dropoff_latitude": v}
        )
    rows += rows[:40]  # filed twice: no partner of itself
    rows += [{"pickup_datetime": "?"}, {**rows[0], "pickup_longitude": None}]
    found = shareable_by_month(trip_rows(spark, rows), keep, minutes=2, crowded_trips=crowded_trips).collect()
    points = sorted({(int(r["pickup_datetime"][14:16]) * 60 + int(r["pickup_datetime"][17:19]), *list(r.values())[1:5]) for r in rows[:500]})
    near = sum(
        any(p != q and abs(p[0] - q[0]) <= 120 and all(abs(a - b) <= 1 / 128 for a, b in zip(p[1:], q[1:], strict=True)) for q in points)
        for p in points
    )
    assert 100 < near < len(points)
    assert [tuple(row) for row in found] == [("2019-01", len(points), near)]


def test_lone_trips_are_compared_in_few_tiles(spark):
    tiles = F.size(_reached(F.col("id") / 10, TILE))
    assert spark.range(800).agg(F.avg(tiles)).first()[0] < 1.3


def test_cells_are_cut_until_none_holds_too_many(spark):
    chance = random.Random(5)
    edges = [-180.0, 0.0, 179.99999999, 90.0, -0.0001, 5e-324, -5e-324]
    points = [(chance.choice(edges), chance.choice([-90.0, 0.0, 45.0, 89.9])) for _ in range(60)]
    points += [(-73.98 + chance.random() / 1000, 40.75 + chance.random() / 1000) for _ in range(300)]
    points += [(-73.5, 40.5)] * 50  # more than may share a cell, all in one place
    out = [(0.0, 0.0), (180.0, 1.0), (None, 1.0), (float("nan"), 1.0), (1.0, 90.0)]
    trips = trip_rows(spark, [{"pickup_longitude": x, "pickup_latitude": y} for x, y in points + out])
    points = [p for p in points if p != (0.0, 0.0)]

    def cut(own, level, x, y):
        if not own:
            return {}
        if len(own) <= 20 or level == 20:
            return {(level, x, y): len(own)}
        found, width, height = {}, 360 / 2 ** (level + 1), 180 / 2 ** (level + 1)
        for i, j in product((0, 1), (0, 1)):
            west, south = (2 * x + i) * width - 180, (2 * y + j) * height - 90
            inside = [p for p in own if west <= p[0] < west + width and south <= p[1] < south + height]
            found |= cut(inside, level + 1, 2 * x + i, 2 * y + j)
        return found

    rows = hot_spots(trips, 20, keep).collect()
    assert {(r.level, r.cell_x, r.cell_y): r.trip_count for r in rows} == cut(points, 0, 0, 0)
    assert sum(r.trip_count for r in rows) == len(points)


def test_peaks_and_nearest_trips_of_a_busy_vendor(spark):
    chance = random.Random(7)
    rows = []
    for i in range(600):
        begin = chance.randrange(22 * 3600)
        end = begin + chance.choice([0, 60, 900, 5000])
        vendor = "A" if i % 3 else chance.choice(["B", "a", None])
        rows.append({"vendor_id": vendor, "pickup_datetime": clock(begin), "dropoff_datetime": clock(end), "trip_distance": float(i)})
    registry = spark.createDataFrame([("A", "x"), ("B", "y")], "vendor_id string, vendor_name string")
    trips = trip_rows(spark, rows)
    spans: dict[str, list] = {}
    for row in rows:
        begin, end = (int(row[k][11:13]) * 3600 + int(row[k][14:16]) * 60 + int(row[k][17:19]) for k in ("pickup_datetime", "dropoff_datetime"))
        if row["vendor_id"] in ("A", "B") and end > begin:
            spans.setdefault(row["vendor_id"], []).append((begin, end))
    for row in peak_trips_by_day(trips, registry, keep).collect():
        counts = Counter({b: sum(begin <= b < end for begin, end in spans[row.vendor_id]) for b, _ in spans[row.vendor_id]})
        most = max(counts.values())
        assert row.peak_trips == most
        assert row.peak_at == clock(min(b for b, n in counts.items() if n == most))[:19].replace("T", " ")
    # A trip is its own nearest one, with a gap of nothing.
    same = nearest_trips(trips, trips, minutes=90).collect()
    assert len(same) == sum(row["vendor_id"] is not None for row in rows)
    assert {row.gap_seconds for row in same} == {0}
