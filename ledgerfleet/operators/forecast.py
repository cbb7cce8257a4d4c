"""Forecasts that learn from the past only, and how they compare with what came."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfleet.functions import parse_decimal
from ledgerfleet.operators.loans import bad_flag, contract_date, normalized_segment
from ledgerfleet.operators.trips import registered_trips

# Known when the contract is signed. Days late and the outstanding balance are not.
CONTRACT_NUMBERS = ("principal", "rate_pct", "term", "total_due", "company_debt", "declared_revenue", "prior_score")
VALUE_GROUPS = 10

LEVEL_WEEKS = 13
SEASON_YEARS = 3


def expected_loss(loans: DataFrame, start: date) -> DataFrame:
    """bad_probability and expected_loss of each loan contracted on or after ``start``, learned from earlier ones.

    The chance of going bad comes from a logistic model in which every number is
    cut into ten groups of equal size, so that it need not rise or fall evenly, and a missing
    value is a group of its own. The expected loss is that chance times the total due
    times the share of it that earlier bad payers left unpaid; NULL without a total due.
    Loans without a real contract date are neither learned from nor forecast. If the earlier
    loans are all good, all bad or none, their share of bad ones, evened out by one
    loan, is the forecast. Returns row_index, total_due, bad, outstanding and both forecasts.
    """
    numbers = {name: F.col(name) for name in CONTRACT_NUMBERS} | {
        "company_age": parse_decimal(F.col("company_age_years")),
        "debt_to_revenue": F.try_divide("company_debt", "declared_revenue"),
        "principal_to_revenue": F.try_divide("principal", "declared_revenue"),
    }
    texts = {"sector": normalized_segment(), "state": F.col("state_code")}
    data = loans.select(
        "row_index",
        "total_due",
        "outstanding",
        bad_flag().alias("bad"),
        contract_date().alias("signed"),
        *(F.coalesce(value.cast("double"), F.lit(float("nan"))).alias(f"number_{name}") for name, value in numbers.items()),
        *(F.when(value != "", value).otherwise(F.lit("missing")).alias(f"text_{name}") for name, value in texts.items()),
    )
    earlier = data.filter((F.col("signed") < start) & F.col("bad").isNotNull()).withColumn("label", F.col("bad").cast("double"))
    unpaid = F.try_divide(*(F.sum(F.when((F.col("bad") == 1) & F.col("total_due").isNotNull() & F.col("outstanding").isNotNull(), F.col(c))) for c in ("outstanding", "total_due")))
    known, bad, unpaid_share = earlier.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(unpaid, F.lit(1.0))).first()

    later = data.filter(F.col("signed") >= start)
    if 0 < bad < known:
        columns = [f"number_{name}" for name in numbers] + [f"text_{name}" for name in texts]
        groups, flags = [f"{c}_group" for c in columns], [f"{c}_flags" for c in columns]
        cut = len(numbers)
        model = Pipeline(
            stages=[
                QuantileDiscretizer(inputCols=columns[:cut], outputCols=groups[:cut], numBuckets=VALUE_GROUPS, handleInvalid="keep"),
                StringIndexer(inputCols=columns[cut:], outputCols=groups[cut:], handleInvalid="keep"),
                OneHotEncoder(inputCols=groups, outputCols=flags, handleInvalid="keep", dropLast=False),
                VectorAssembler(inputCols=flags, outputCol="features"),
                LogisticRegression(regParam=0.01, maxIter=50),
            ]
        ).fit(earlier)
        later = model.transform(later).withColumn("bad_probability", vector_to_array("probability")[1])
    else:
        later = later.withColumn("bad_probability", F.lit((bad + 0.5) / (known + 1)))
    loss = F.greatest(F.col("bad_probability") * F.col("total_due") * F.lit(float(unpaid_share)), F.lit(0.0))
    return later.select(
        "row_index",
        "total_due",
        "bad",
        "outstanding",
        "bad_probability",
        F.when(F.col("total_due").isNotNull(), loss).alias("expected_loss"),
    )


def loss_forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row: in which share of pairs a bad loan had the higher probability, and expected against actual loss."""
    known = forecast.filter("bad is not null").withColumn("label", F.col("bad").cast("double"))
    pairs = BinaryClassificationEvaluator(rawPredictionCol="bad_probability").evaluate(known)
    return known.agg(
        F.count("*").alias("loan_count"),
        F.lit(pairs).alias("pairs_in_order"),
        F.sum("expected_loss").alias("expected_loss"),
        F.sum(F.when(F.col("bad") == 1, F.col("outstanding"))).alias("actual_loss"),
    )


def week_start(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(F.next_day(day, "MO"), 7)


def vendor_demand(trips: DataFrame, registry: DataFrame, start: date, weeks: int) -> DataFrame:
    """Each registered vendor's trips per week from the Monday ``start``, and their forecast from earlier weeks.

    The forecast is the vendor's weekly mean over the last 13 weeks, times what the season does: how all
    vendors' trips in the same week of up to three earlier years compared with the 13 weeks before
    ``start`` in those years. Years that the history does not cover in full are left out; without any, the
    mean stands. ``last_year`` is the vendor's count of 52 weeks before. Trips are first counted per
    vendor and week, which all that follows is derived from.
    """
    if start.weekday():
        raise ValueError(f"{start} is no Monday")
    counts = (
        registered_trips(trips.filter("pickup_date is not null"), registry)
        .groupBy("vendor_id", week_start(F.col("pickup_date")).alias("week_start"))
        .agg(F.count("*").alias("n"))
    )
    past = counts.filter(F.col("week_start") < start)
    level = past.filter(F.col("week_start") >= start - timedelta(weeks=LEVEL_WEEKS)).groupBy("vendor_id").agg((F.sum("n") / LEVEL_WEEKS).alias("level"))

    totals = past.groupBy("week_start").agg(F.sum("n").alias("n"))
    anchors = F.explode(F.array(*(F.lit(start - timedelta(weeks=52 * year)) for year in range(1, SEASON_YEARS + 1))))
    by_year = (
        totals.select("week_start", "n", anchors.alias("anchor"))
        .withColumn("ahead", (F.datediff("week_start", "anchor") / 7).cast("int"))
        .join(totals.agg(F.min("week_start").alias("oldest")), F.date_sub("anchor", 7 * LEVEL_WEEKS) >= F.col("oldest"), "left_semi")
        .filter(F.col("ahead").between(-LEVEL_WEEKS, weeks - 1))
    )
    usual = by_year.filter("ahead < 0").agg(F.sum("n") / LEVEL_WEEKS).scalar()
    season = by_year.filter("ahead >= 0").groupBy("ahead").agg(F.try_divide(F.sum("n"), usual).alias("season"))

    grid = registry.select("vendor_id", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")).withColumn(
        "week_start", F.date_add(F.lit(start), F.col("ahead") * 7)
    )
    last_year = counts.select("vendor_id", F.date_add("week_start", 7 * 52).alias("week_start"), F.col("n").alias("last_year"))
    none = F.lit(0)
    return (
        grid.join(counts.withColumnRenamed("n", "trip_count"), ["vendor_id", "week_start"], "left")
        .join(last_year, ["vendor_id", "week_start"], "left")
        .join(level, "vendor_id", "left")
        .join(season, "ahead", "left")
        .select(
            "vendor_id",
            "week_start",
            F.coalesce("trip_count", none).alias("trip_count"),
            (F.coalesce("level", F.lit(0.0)) * F.coalesce("season", F.lit(1.0))).alias("forecast"),
            F.coalesce("last_year", none).alias("last_year"),
        )
    )


def demand_forecast_quality(demand: DataFrame) -> DataFrame:
    """One row: the absolute errors of the forecast and of repeating last year, summed over vendors and weeks."""

    def error(name: str) -> Column:
        return F.sum(F.abs(F.col(name) - F.col("trip_count")).cast("double"))

    return demand.agg(
        F.sum("trip_count").alias("trip_count"), error("forecast").alias("forecast_error"), error("last_year").alias("last_year_error")
    )
