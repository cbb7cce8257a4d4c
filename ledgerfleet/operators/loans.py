"""Loan portfolio operators: delinquency flags, loss, risk score and metrics.

Every function takes and returns a DataFrame and adds no shuffle unless it
aggregates. Per-loan operators are narrow projections that pipeline with the
scan in one stage; aggregates are single ``groupBy`` passes whose partial
aggregation runs before the shuffle, so a hot segment costs one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfleet.functions import parse_decimal
from ledgerfleet.sources.loans import blank_row

DELINQUENCY_DAYS = 180

# Score weights for days late, company debt and loss (final set) and the
# first set tried before it.
FINAL_WEIGHTS = (0.55, 0.12, 3.3)
INITIAL_WEIGHTS = (0.55, 0.33, 0.12)

SCORE_FLOOR = 0
SCORE_CEILING = 1000

DECIMAL_COMMA_FIELDS = ("principal", "rate_pct", "term", "total_due", "outstanding", "days_late")


# ---------------------------------------------------------------- raw ledger


def drop_blank_rows(raw: DataFrame) -> DataFrame:
    """Drop ledger lines whose every field but ``row_index`` is missing.

    Other rows are kept exactly as stored, partly empty ones included.
    """
    return raw.filter(~blank_row(raw))


def column_values(raw: DataFrame, column: str = "term") -> DataFrame:
    """``row_index`` and one raw column of the non-blank rows, as stored."""
    return drop_blank_rows(raw).select("row_index", column)


def normalize_decimals(raw: DataFrame, columns: Sequence[str] = DECIMAL_COMMA_FIELDS) -> DataFrame:
    """Parse decimal-comma columns into doubles for every ledger row."""
    return raw.select("row_index", *[parse_decimal(F.col(c)).alias(c) for c in columns])


# ---------------------------------------------------------------- per-loan flags


def _whole_days_above(days: Column, threshold: float) -> Column:
    """``trunc(days) > threshold`` without casting to an integer type.

    The whole part of ``days`` is an integer, so it exceeds the threshold
    exactly when it reaches ``floor(threshold) + 1``; truncation toward zero
    makes that ``days >= m`` for positive ``m`` and ``days > m - 1`` otherwise.
    Avoiding the cast keeps huge values from overflowing.
    """
    m = math.floor(threshold) + 1
    return days >= m if m >= 1 else days > m - 1


def bad_flag(threshold: float = DELINQUENCY_DAYS) -> Column:
    """1 when the whole days late exceed the threshold, 0 otherwise, NULL if unknown."""
    days = F.col("days_late")
    return F.when(days.isNotNull(), _whole_days_above(days, threshold).cast("int"))


def delinquent_loss() -> Column:
    """``outstanding / total_due`` rounded half to even to a whole number.

    0.5 gives 0 and 1.5 gives 2; ratios above 1 are not capped. NULL when a
    value is missing, the divisor is 0, or the ratio does not fit an int.
    """
    ratio = F.try_divide(F.col("outstanding"), F.col("total_due"))
    return F.bround(ratio, 0).try_cast("int")


def loss_flag(threshold: float = DELINQUENCY_DAYS) -> Column:
    """The delinquent loss for loans strictly past the threshold (untruncated), else 0."""
    return F.when(F.col("days_late") > threshold, delinquent_loss()).otherwise(F.lit(0))


def raw_score(weights: Sequence[float] = FINAL_WEIGHTS, loss: Column | None = None) -> Column:
    """``w1*days_late + w2*company_debt + w3*loss`` in double precision, left to right."""
    delay_w, debt_w, loss_w = weights
    loss = F.col("loss") if loss is None else loss
    return (
        F.lit(float(delay_w)) * F.col("days_late")
        + F.lit(float(debt_w)) * F.col("company_debt")
        + F.lit(float(loss_w)) * loss.cast("double")
    )


def bounded_score(
    raw: Column,
    bad: Column,
    loss: Column,
    lo: int = SCORE_FLOOR,
    hi: int = SCORE_CEILING,
) -> Column:
    """Clamp a raw score to ``[lo, hi]``, then truncate it to a whole number.

    NULL when ``bad`` or ``loss`` is NULL (days late unknown, or a loss that
    cannot be computed). A missing company debt scores ``lo``. Higher is
    riskier.
    """
    clamped = F.least(F.lit(float(hi)), F.greatest(F.lit(float(lo)), raw))
    return (
        F.when(bad.isNull() | loss.isNull(), F.lit(None).cast("int"))
        .when(F.col("company_debt").isNull(), F.lit(lo))
        .otherwise(clamped.cast("int"))
    )


def with_risk_fields(
    loans: DataFrame,
    weights: Sequence[float] = FINAL_WEIGHTS,
    threshold: float = DELINQUENCY_DAYS,
    lo: int = SCORE_FLOOR,
    hi: int = SCORE_CEILING,
) -> DataFrame:
    """Add ``bad``, ``loss``, ``raw_score`` and ``new_score`` to typed loans."""
    flagged = loans.withColumns({"bad": bad_flag(threshold), "loss": loss_flag(threshold)})
    scored = flagged.withColumn("raw_score", raw_score(weights))
    return scored.withColumn(
        "new_score", bounded_score(F.col("raw_score"), F.col("bad"), F.col("loss"), lo, hi)
    )


def delinquent_loans(loans: DataFrame, threshold: float = DELINQUENCY_DAYS) -> DataFrame:
    """Loans strictly more than ``threshold`` days late (180.4 qualifies, 180 does not)."""
    return loans.filter(F.col("days_late") > threshold)


def bad_payer_loss(loans: DataFrame, threshold: float = DELINQUENCY_DAYS) -> DataFrame:
    """Delinquent loans with their rounded loss ratio."""
    return delinquent_loans(loans, threshold).select(
        "row_index", "outstanding", "total_due", delinquent_loss().alias("loss")
    )


def score_report(loans: DataFrame, weights: Sequence[float] = FINAL_WEIGHTS) -> DataFrame:
    """Per-loan score report: inputs, bad and loss flags and the 0-1000 score."""
    return with_risk_fields(loans, weights).select(
        "row_index",
        "declared_revenue",
        "company_debt",
        "days_late",
        "prior_score",
        "bad",
        "loss",
        "new_score",
    )


def compare_weightings(loans: DataFrame, weight_sets: Mapping[str, Sequence[float]]) -> DataFrame:
    """One bounded-score column per named weight set, side by side, in one pass."""
    flagged = loans.withColumns({"bad": bad_flag(), "loss": loss_flag()})
    columns = [
        bounded_score(raw_score(w), F.col("bad"), F.col("loss")).alias(name)
        for name, w in weight_sets.items()
    ]
    return flagged.select("row_index", *columns)


# ---------------------------------------------------------------- aggregates


def _weighted_average(value: str, weight: str) -> Column:
    """Mean of ``value`` weighted by ``weight``.

    The numerator covers loans with both values; the divisor covers every
    loan with a weight. A zero or empty divisor gives NULL.
    """
    numerator = F.sum(F.col(weight) * F.col(value))
    return F.try_divide(F.coalesce(numerator, F.lit(0.0)), F.sum(weight))


def _weighted_mean(value: str, scale: int, weight: str = "principal") -> Column:
    """``_weighted_average`` rounded half to even to ``scale`` decimals."""
    return F.bround(_weighted_average(value, weight), scale)


def averages_by_weight(loans: DataFrame, weights: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The average of each value column under each weight column, unrounded, one row per pair.

    All averages come from one pass over the loans.
    """
    pairs = [(weight, value) for weight in weights for value in values]
    averages = loans.agg(*(_weighted_average(value, weight).alias(f"_{i}") for i, (weight, value) in enumerate(pairs)))
    rows = F.array(
        *(
            F.struct(F.lit(weight).alias("weight_column"), F.lit(value).alias("value_column"), F.col(f"_{i}").alias("weighted_avg"))
            for i, (weight, value) in enumerate(pairs)
        )
    )
    return averages.select(F.inline(rows))


def _loss_ratio() -> Column:
    """Outstanding balance of bad payers over the total due of all loans."""
    bad_outstanding = F.coalesce(
        F.sum(F.when(F.col("bad") == 1, F.col("outstanding"))), F.lit(0.0)
    )
    return F.try_divide(bad_outstanding, F.sum("total_due"))


def average_ticket(loans: DataFrame, by: Sequence[str] = (), principal: str = "principal") -> DataFrame:
    """``avg_ticket``: mean principal (nulls skipped, unrounded), overall or per group."""
    return loans.groupBy(*by).agg(F.avg(principal).alias("avg_ticket"))


def weighted_rate(
    loans: DataFrame, by: Sequence[str] = (), rate: str = "rate_pct", weight: str = "principal"
) -> DataFrame:
    """``avg_rate_pct``: rate weighted by principal, rounded half to even to 4 decimals."""
    return loans.groupBy(*by).agg(_weighted_mean(rate, 4, weight).alias("avg_rate_pct"))


def weighted_term(
    loans: DataFrame, by: Sequence[str] = (), term: str = "term", weight: str = "principal"
) -> DataFrame:
    """``avg_term``: term weighted by principal, rounded half to even to 2 decimals."""
    return loans.groupBy(*by).agg(_weighted_mean(term, 2, weight).alias("avg_term"))


def bad_counts(loans: DataFrame, threshold: float = DELINQUENCY_DAYS) -> DataFrame:
    """Loans per bad flag (1, 0, and NULL when days late are unknown)."""
    return loans.groupBy(bad_flag(threshold).alias("bad")).agg(F.count(F.lit(1)).alias("loan_count"))


def portfolio_metrics() -> list[Column]:
    """Average ticket, weighted rate and term, and bad rate of a loan group."""
    return [
        F.count(F.lit(1)).alias("loan_count"),
        F.avg("principal").alias("avg_ticket"),
        _weighted_mean("rate_pct", 4).alias("avg_rate_pct"),
        _weighted_mean("term", 2).alias("avg_term"),
        F.avg("bad").alias("bad_rate"),
    ]


def portfolio_summary(loans: DataFrame) -> DataFrame:
    """One-row portfolio summary in a single aggregation pass."""
    risk = loans.withColumns({"bad": bad_flag(), "loss_delinquent": delinquent_loss()})
    delinquent = F.col("days_late") > DELINQUENCY_DAYS
    return risk.agg(
        F.avg("principal").alias("avg_ticket"),
        _weighted_mean("rate_pct", 4).alias("avg_rate_pct"),
        _weighted_mean("term", 2).alias("avg_term"),
        F.count_if(F.col("bad") == 1).alias("bad_loans"),
        F.count_if(F.col("bad") == 0).alias("good_loans"),
        F.count_if(delinquent & (F.col("loss_delinquent") == 1)).alias("delinquent_loss_1"),
        F.count_if(delinquent & (F.col("loss_delinquent") == 0)).alias("delinquent_loss_0"),
        _loss_ratio().alias("loss_ratio"),
    )


def normalized_segment() -> Column:
    """Business segment with surrounding white space removed, lower-cased."""
    return F.lower(F.trim(F.col("segment"), F.lit(" \t\n\r\f\u000b")))


def metrics_by(loans: DataFrame, key: Column, with_loss_ratio: bool = False) -> DataFrame:
    """Loan count, ticket, weighted rate and term and bad rate per group key."""
    measures = portfolio_metrics()
    if with_loss_ratio:
        measures.append(_loss_ratio().alias("loss_ratio"))
    return loans.withColumn("bad", bad_flag()).groupBy(key).agg(*measures)


def metrics_with_subtotals(loans: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``metrics_by`` for every subset of the group keys at once, the whole portfolio included.

    ``grouped_by`` names the keys of a row's subset joined by '+', 'total' for
    none. A key outside the subset is NULL; one inside it is NULL for the loans
    that lack it. All subsets come from one scan of the loans.
    """
    counted = [F.when(F.grouping(name) == 0, F.lit(name)) for name in keys]
    measures = ("principal", "rate_pct", "term", "outstanding", "total_due")
    cube = (
        loans.select(*(key.alias(name) for name, key in keys.items()), *measures, bad_flag().alias("bad"))
        .cube(*keys)
        .agg(F.concat_ws("+", *counted).alias("subset"), *portfolio_metrics(), _loss_ratio().alias("loss_ratio"))
    )
    grouped_by = F.when(F.col("subset") == "", F.lit("total")).otherwise(F.col("subset"))
    return cube.select(grouped_by.alias("grouped_by"), *[c for c in cube.columns if c != "subset"])


def loss_ratio_by(loans: DataFrame, key: Column) -> DataFrame:
    """Bad payers' outstanding balance over the group's total due."""
    bad_outstanding = F.coalesce(
        F.sum(F.when(F.col("bad") == 1, F.col("outstanding"))), F.lit(0.0)
    )
    return (
        loans.withColumn("bad", bad_flag())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            bad_outstanding.alias("bad_outstanding"),
            F.sum("total_due").alias("total_due"),
        )
        .withColumn("loss_ratio", F.try_divide(F.col("bad_outstanding"), F.col("total_due")))
    )


def contract_date() -> Column:
    """The contract date, NULL unless it is a real 'dd/mm/yyyy' calendar date."""
    written = F.col("contract_date")
    return F.when(written.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(written, "dd/MM/yyyy"))


def contract_month() -> Column:
    """'yyyy-mm' of a 'dd/mm/yyyy' contract date that is a real calendar date."""
    return F.date_format(contract_date(), "yyyy-MM")


def loss_counts(loans: DataFrame, threshold: float = DELINQUENCY_DAYS) -> DataFrame:
    """Delinquent loans per loss value, every value (and NULL) reported."""
    return (
        bad_payer_loss(loans, threshold)
        .groupBy("loss")
        .agg(F.count(F.lit(1)).alias("loan_count"))
    )


def reclassify_by_loss(loans: DataFrame) -> DataFrame:
    """Bad and good counts before and after treating zero-loss bad payers as good."""
    risk = loans.withColumns({"bad": bad_flag(), "loss": loss_flag()})
    bad = F.col("bad")
    zero_loss = F.col("loss") == 0
    return risk.agg(
        F.count_if(bad == 1).alias("bad_before"),
        F.count_if(bad == 0).alias("good_before"),
        F.count_if((bad == 1) & ~F.coalesce(zero_loss, F.lit(False))).alias("bad_after"),
        (F.count_if(bad == 0) + F.count_if((bad == 1) & F.coalesce(zero_loss, F.lit(False)))).alias(
            "good_after"
        ),
    )


PROFILE_FEATURES = (
    "principal",
    "rate_pct",
    "term",
    "days_late",
    "company_debt",
    "declared_revenue",
    "prior_score",
)


def payer_profile(loans: DataFrame, label: str = "bad") -> DataFrame:
    """Loan count and mean of each numeric feature per class of ``bad`` or ``loss``."""
    if label not in ("bad", "loss"):
        raise ValueError("label must be 'bad' or 'loss'")
    flag = bad_flag() if label == "bad" else loss_flag()
    return (
        loans.withColumn("label", flag)
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            *[F.avg(c).alias(f"avg_{c}") for c in PROFILE_FEATURES],
        )
    )


def score_validation(loans: DataFrame, width: int = 100) -> DataFrame:
    """Loans, bad rate and loss ratio per score band of the new and the prior score.

    Both scores are banded in one pass: each loan is emitted once per score
    name (two rows), then a single aggregation groups by name and band.
    """
    risk = with_risk_fields(loans)
    scores = F.array(
        F.struct(F.lit("new_score").alias("score_name"), F.col("new_score").cast("double").alias("score")),
        F.struct(F.lit("prior_score").alias("score_name"), F.col("prior_score").alias("score")),
    )
    long = risk.select("bad", "outstanding", "total_due", F.inline(scores))
    return (
        long.filter(F.col("score").isNotNull())
        .withColumn("band", F.floor(F.col("score") / F.lit(float(width))))
        .groupBy("score_name", "band")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.avg("bad").alias("bad_rate"),
            _loss_ratio().alias("loss_ratio"),
        )
    )


def score_crosstab(loans: DataFrame, width: int = 100) -> DataFrame:
    """Loans and bad rate per pair of new-score band and prior-score band."""
    risk = with_risk_fields(loans)
    return (
        risk.filter(F.col("new_score").isNotNull() & F.col("prior_score").isNotNull())
        .groupBy(
            F.floor(F.col("new_score") / F.lit(float(width))).alias("new_band"),
            F.floor(F.col("prior_score") / F.lit(float(width))).alias("prior_band"),
        )
        .agg(F.count(F.lit(1)).alias("loan_count"), F.avg("bad").alias("bad_rate"))
    )


def score_drift_by_month(loans: DataFrame, weights: Sequence[float] = FINAL_WEIGHTS) -> DataFrame:
    """Per contract month: loans, bad rate, mean new score and mean prior score.

    A score that keeps ranking risk shows mean scores moving with the bad
    rate from month to month. Loans without a real contract date form the
    NULL month.
    """
    risk = with_risk_fields(loans, weights)
    return risk.groupBy(contract_month().alias("contract_month")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.avg("bad").alias("bad_rate"),
        F.avg("new_score").alias("avg_new_score"),
        F.avg("prior_score").alias("avg_prior_score"),
    )
