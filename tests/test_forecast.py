"""Forecasts learn from the past only and beat the simple alternative."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerfleet.operators.forecast import demand_forecast_quality, expected_loss, loss_forecast_quality, vendor_demand
from ledgerfleet.plans import tables

SIGNED = date(2017, 1, 1)
MONDAY = date(2021, 10, 4)


def test_losses_are_ranked_and_sized(spark, data_root):
    found = expected_loss(tables.seasoned_loans(spark, f"{data_root}/sf0.1"), SIGNED).cache()
    quality = loss_forecast_quality(found).first()
    assert quality.loan_count > 3000
    assert quality.pairs_in_order > 0.74
    assert abs(quality.expected_loss / quality.actual_loss - 1) < 0.25
    assert found.filter("bad_probability is null or bad_probability not between 0 and 1").isEmpty()
    assert found.filter("(expected_loss is null) <> (total_due is null) or expected_loss < 0").isEmpty()


def test_outcomes_of_forecast_loans_change_nothing(spark, medium_dir):
    loans = tables.seasoned_loans(spark, medium_dir)
    late = F.col("contract_date").rlike("/20(1[7-9]|2.)$")
    changed = loans.withColumns({c: F.when(late, F.lit(7.0)).otherwise(F.col(c)) for c in ("days_late", "outstanding")})
    columns = ("row_index", "bad_probability", "expected_loss")
    first, second = ({row[0]: row[1:] for row in expected_loss(df, SIGNED).select(*columns).collect()} for df in (loans, changed))
    assert first.keys() == second.keys() and len(first) > 100
    assert all(b == pytest.approx(a) for a, b in zip(first.values(), map(second.get, first), strict=True))


def test_without_bad_loans_to_learn_from_the_share_is_the_forecast(spark, medium_dir):
    loans = tables.seasoned_loans(spark, medium_dir)
    found = expected_loss(loans, date(1990, 1, 1)).select("bad_probability").distinct().collect()
    assert [row.bad_probability for row in found] == [0.5]
    assert expected_loss(loans.limit(0), SIGNED).count() == 0


def test_demand_is_forecast_from_earlier_weeks(spark, data_root):
    folder = f"{data_root}/sf0.1"
    trips, registry = tables.trips(spark, folder), tables.registry(spark, folder)
    demand = vendor_demand(trips, registry, MONDAY, 12).cache()
    quality = demand_forecast_quality(demand).first()
    assert quality.trip_count > 10_000 and quality.forecast_error < 0.9 * quality.last_year_error
    assert demand.count() == 12 * registry.count() and demand.filter("forecast is null or forecast < 0").isEmpty()
    past = vendor_demand(trips.filter(F.col("pickup_date") < MONDAY), registry, MONDAY, 12)
    assert past.agg(F.sum("trip_count")).first()[0] == 0
    both = demand.join(past.select("vendor_id", "week_start", F.col("forecast").alias("again")), ["vendor_id", "week_start"])
    assert both.filter("abs(forecast - again) > 1e-9").isEmpty() and both.count() == demand.count()
    with pytest.raises(ValueError, match="no Monday"):
        vendor_demand(trips, registry, date(2021, 10, 5), 12)
