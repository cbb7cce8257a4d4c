"""Readers round-trip the sample tables through their source file formats.

The lookup files written here (names, addresses, contacts) are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerfleet import sources
from ledgerfleet.functions import YEAR_SUFFIX
from ledgerfleet.plans import tables
from ledgerfleet.plans.trip_jobs import CURATED_COLUMNS, build_curated_table
from ledgerfleet.sources.delimited import read_delimited


def test_yearly_json_files_read_in_one_scan(spark, small_dir, tmp_path):
    raw = tables.raw_trips(spark, small_dir).toPandas()
    root = tmp_path / "landing"
    for source_file, group in raw.groupby("source_file"):
        path = root / source_file
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w") as out:
            for record in group.drop(columns=["source_file"]).to_dict("records"):
                clean = {k: (None if v != v else v) for k, v in record.items()}  # NaN -> null
                out.write(json.dumps(clean) + "\n")
    from_json = sources.read_trip_files(spark, str(root / "rides" / "*" / "*.jsonl"), fmt="json")
    expected = sources.with_trip_calendar(tables.raw_trips(spark, small_dir))
    assert from_json.count() == expected.count()
    relative = F.regexp_extract("source_file", r"(rides/.*)$", 1)
    left = from_json.withColumn("source_file", relative).select("year", "week", "source_file", "vendor_id", "pickup_datetime", "trip_distance")
    right = expected.select("year", "week", "source_file", "vendor_id", "pickup_datetime", "trip_distance")
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_semicolon_ledger_round_trip(spark, small_dir, tmp_path):
    raw = tables.raw_ledger(spark, small_dir)
    path = str(tmp_path / "ledger")
    # Written with a header line and ';' as separator, nulls as empty fields.
    (
        raw.write.option("header", True)
        .option("sep", ";")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = sources.read_ledger_csv(spark, path)
    assert back.count() == raw.count()
    typed_back = sources.typed_loans(back)
    typed = sources.typed_loans(raw)
    # Empty and NULL fields are both missing, so the typed tables agree.
    assert typed_back.exceptAll(typed).count() == 0 and typed.exceptAll(typed_back).count() == 0


def test_lookup_csvs_with_bom_and_crlf(spark, tmp_path):
    vendors = tmp_path / "vendors.csv"
    vendors.write_bytes(
        "﻿vendor_id,name,address,city,state,zip,country,contact,current\r\n"
        'AB,"Cabs, Inc",1 Main St,Town,ZZ,01234,Land,desk@cabs.example,Yes\r\n'
        "AB,Alpha Cabs,,,,,,,No\r\n"
        "CD,Dee,,,,,,5551234,yes\r\n".encode("utf-8")
    )
    registry = {r.vendor_id: (r.vendor_name, r.registry_rows) for r in sources.vendor_registry(sources.read_vendor_csv(spark, str(vendors))).collect()}
    assert registry == {"AB": ("Alpha Cabs", 2), "CD": ("Dee", 1)}
    zips = [r.zip for r in sources.read_vendor_csv(spark, str(vendors)).collect()]
    assert "01234" in zips
    codes = tmp_path / "codes.csv"
    codes.write_bytes(
        "﻿payment_type,payment_lookup\r\npayment_type,payment_lookup\r\nCA,Cash\r\nFREE ,No Charge\r\n17,Reserved\r\n".encode("utf-8")
    )
    methods = {r.payment_type: r.payment_method for r in sources.payment_methods(sources.read_payment_csv(spark, str(codes))).collect()}
    assert methods == {"CA": "Cash", "FREE ": "No Charge"}


def test_curated_table_rerun_replaces_partitions(spark, small_dir, tmp_path):
    out = str(tmp_path / "curated")
    trips_path = tables.table_path(small_dir, "trip_records")
    registry_path = tables.table_path(small_dir, "vendor_registry")
    codes_path = tables.table_path(small_dir, "payment_codes")
    build_curated_table(spark, trips_path, registry_path, codes_path, out)
    first = spark.read.parquet(out).count()
    build_curated_table(spark, trips_path, registry_path, codes_path, out)
    assert spark.read.parquet(out).count() == first == tables.raw_trips(spark, small_dir).count()
    years = sorted(r.year for r in spark.read.parquet(out).select("year").distinct().collect())
    assert len(years) > 1
    partitions = sorted(name for name in os.listdir(out) if name.startswith("year="))
    assert partitions == sorted(f"year={y}" for y in years)
    curated = spark.read.parquet(out).select(*CURATED_COLUMNS)
    known = {r.vendor_id for r in tables.registry(spark, small_dir).collect()}
    assert all(r.registered == (r.vendor_id in known) for r in curated.select("vendor_id", "registered").collect())
    assert curated.filter(~F.col("registered") & F.col("vendor_name").isNotNull()).count() == 0


def test_ledger_files_are_read_by_their_headers(spark, tmp_path):
    fields = sources.LEDGER_SCHEMA.fieldNames()
    row = dict.fromkeys(fields, "")
    rows = [row | {"row_index": "1", "principal": "10,5", "term": "12", "segment": ' a;"b"\nc '}]
    rows.append(row | {"row_index": "2", "principal": "7", "state_code": "SP"})

    def write(name, order, own):
        quoted = ['"' + own.get(field, "x").replace('"', '""') + '"' if own.get(field, "x") else "" for field in order]
        (tmp_path / name).write_text(";".join(order) + "\n" + ";".join(quoted) + "\n")

    write("a.csv", fields, rows[0])
    write("b.csv", ["remark", *reversed(fields)], rows[1])
    found = {r.row_index: r for r in sources.typed_loans(sources.read_ledger_csv(spark, str(tmp_path))).collect()}
    assert (found[1].principal, found[1].term, found[1].segment) == (10.5, 12.0, ' a;"b"\nc ')
    assert (found[2].principal, found[2].term, found[2].state_code) == (7.0, None, "SP")

    write("c.csv", [field for field in fields if field != "term"], rows[0])
    with pytest.raises(ValueError, match="c.csv has no column term"):
        sources.read_ledger_csv(spark, str(tmp_path))


@pytest.mark.parametrize("multi_line", [True, False])
def test_needed_columns_may_stand_anywhere_among_many(spark, tmp_path, multi_line):
    others = [f"extra {i}" for i in range(150)]
    (tmp_path / "wide name.csv").write_text(";".join([*others, "b", "a"]) + "\n" + ";".join([*map(str, range(150)), " x ", "\"y;z\""]) + "\n")
    with gzip.open(tmp_path / "packed.csv.gz", "wt") as file:
        file.write("\ufeffa;b\n1;\n2;3\n")
    (tmp_path / "empty.csv").write_text("")
    found = read_delimited(spark, str(tmp_path), ["a", "b"], multi_line=multi_line)
    assert sorted(map(tuple, found.collect())) == [("1", None), ("2", "3"), ("y;z", " x ")]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_header_that_lacks_most_columns_names_the_first(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("z;y\n1;2\n")
    with pytest.raises(ValueError, match="bad.csv has no column a"):
        read_delimited(spark, str(tmp_path), ["a", "b", "c"])


def test_the_year_can_come_from_the_end_of_a_file_name(spark, tmp_path):
    for name in ("trips-2019.json", "rides-2018-x.json", "2017-trips-2020.json"):
        (tmp_path / name).write_text('{"vendor_id": "AA", "pickup_datetime": "2019-01-07"}\n')
    trips = sources.read_trip_files(spark, str(tmp_path), "json", YEAR_SUFFIX)
    assert {os.path.basename(r.source_file): (r.year, r.week) for r in trips.collect()} == {
        "trips-2019.json": (2019, 2), "rides-2018-x.json": (None, 2), "2017-trips-2020.json": (2020, 2),
    }
