"""Physical plans: pushdown, pruning, no Python in the hot path, one scan of the trips."""

from __future__ import annotations

import re

from ledgerfleet.operators import loans as L
from ledgerfleet.operators import quality
from ledgerfleet.plans import loan_jobs, tables, trip_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Scan parquet[^\n]*\n[^\n]*\n[^\n]*\nLocation: InMemoryFileIndex \[[^\]]*{table}", plan))


def test_per_loan_reports_are_one_stage_without_shuffle(spark, small_dir):
    for df in (loan_jobs.bad_payer_loss(spark, small_dir), L.score_report(tables.loans(spark, small_dir))):
        plan = formatted(df)
        assert "Exchange" not in plan
        assert "Python" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = formatted(trip_jobs.measured_trips(spark, small_dir))
    assert "PushedFilters: [IsNotNull(trip_distance)]" in plan
    plan = formatted(trip_jobs.tag_trip_week(spark, small_dir))
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert read_schema == "struct<source_file:string,pickup_datetime:string>"


def test_core_trip_reports_stay_in_the_jvm(spark, small_dir):
    for job in (trip_jobs.trips_by_week, trip_jobs.top_vendor_by_year):
        assert "Python" not in formatted(job(spark, small_dir))
    report = quality.trip_quality_report(
        tables.raw_trips(spark, small_dir), tables.registry(spark, small_dir), tables.payment_methods(spark, small_dir)
    )
    plan = formatted(report)
    assert "Python" not in plan
    # The report shuffles row digests and flags, never whole rows.
    assert scans_of(plan, "trip_records") == 1
    assert "ReadSchema: struct<source_file:string" in plan


def test_flagship_reads_the_trips_once(spark, small_dir):
    # The pre-aggregate is checkpointed once; the answer's plan reads only
    # the stored matrix and the lookups, however many branches use it.
    df = trip_jobs.top_vendor_trips_in_busiest_week(spark, small_dir)
    df.collect()
    plan = formatted(df)
    assert scans_of(plan, "trip_records") == 0
    assert "SortMergeJoin" not in plan


def test_lookups_are_broadcast_while_small(spark, small_dir):
    df = trip_jobs.trips_with_vendor_name(spark, small_dir)
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


def test_trips_are_not_shuffled_to_meet_small_stored_tables(spark, medium_dir):
    """With a limit below the size of the trips and above that of the small table, the join needs no exchange."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        weeks = plan_of(trip_jobs.trips_in_busiest_weeks(spark, medium_dir))
        outliers = plan_of(trip_jobs.trip_distance_outliers(spark, medium_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in weeks and "SortMergeJoin" not in weeks
    assert "BroadcastHashJoin" in outliers and "SortMergeJoin" not in outliers
    assert "Exchange hashpartitioning" not in weeks
