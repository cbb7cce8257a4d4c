"""Loan portfolio jobs over a data folder.

Every job reads the raw ledger with its declared all-text schema, drops
blank lines, parses the decimal-comma numbers, and runs one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfleet import sources
from ledgerfleet.operators import loans as L
from ledgerfleet.operators import forecast, models, quality, search, sketches, traits
from ledgerfleet.plans import tables
from ledgerfleet.plans.output import result_path, write_table


# ---------------------------------------------------------------- reading and cleaning


def read_loan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans table: declared schema, blank lines dropped, numbers parsed; written as a table."""
    source = tables.table_path(data_dir, "loan_ledger")
    typed = tables.loans(spark, data_dir)
    return write_table(typed, result_path(spark, "loans_typed", source))


def drop_blank_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger without its blank lines, other rows exactly as stored."""
    return L.drop_blank_rows(tables.raw_ledger(spark, data_dir))


def loan_column_values(spark: SparkSession, data_dir: str, column: str = "term") -> DataFrame:
    """Raw values of one column of the non-blank rows (term by default)."""
    return L.column_values(tables.raw_ledger(spark, data_dir), column)


def normalize_loan_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six decimal-comma columns parsed to doubles, for every ledger row."""
    return L.normalize_decimals(tables.raw_ledger(spark, data_dir))


# ---------------------------------------------------------------- per-loan


def delinquent_loans(spark: SparkSession, data_dir: str, threshold: float = L.DELINQUENCY_DAYS) -> DataFrame:
    """Loans strictly more than ``threshold`` days late, all columns."""
    return L.delinquent_loans(tables.loans(spark, data_dir), threshold)


def flag_bad_loans(spark: SparkSession, data_dir: str, threshold: float = L.DELINQUENCY_DAYS) -> DataFrame:
    """Each loan's bad flag: whole days late above the threshold."""
    return tables.loans(spark, data_dir).select("row_index", "days_late", L.bad_flag(threshold).alias("bad"))


def bad_payer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquent loans with their rounded loss ratio."""
    return L.bad_payer_loss(tables.loans(spark, data_dir))


def flag_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's loss flag (0 unless delinquent)."""
    return tables.loans(spark, data_dir).select("row_index", "days_late", L.loss_flag().alias("loss"))


def raw_loan_score(spark: SparkSession, data_dir: str, weights=L.FINAL_WEIGHTS) -> DataFrame:
    """Unclamped weighted score per loan."""
    risk = tables.loans(spark, data_dir).withColumn("loss", L.loss_flag())
    return risk.select("row_index", "days_late", "company_debt", "loss", L.raw_score(weights).alias("raw_score"))


def bounded_loan_score(spark: SparkSession, data_dir: str, lo: int = L.SCORE_FLOOR, hi: int = L.SCORE_CEILING) -> DataFrame:
    """Raw score and its clamped, truncated 0-1000 version per loan."""
    risk = L.with_risk_fields(tables.loans(spark, data_dir), lo=lo, hi=hi)
    return risk.select("row_index", "raw_score", "new_score")


def loan_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-loan score report, written as the scored-loans table."""
    source = tables.table_path(data_dir, "loan_ledger")
    report = L.score_report(tables.loans(spark, data_dir))
    return write_table(report, result_path(spark, "scored_loans", source))


def compare_weightings(spark: SparkSession, data_dir: str, extra_sets=None) -> DataFrame:
    """Scores under the first and the final weight sets (and any extra named sets)."""
    sets = {"score_initial": L.INITIAL_WEIGHTS, "score_final": L.FINAL_WEIGHTS}
    sets.update(extra_sets or {})
    return L.compare_weightings(tables.loans(spark, data_dir), sets)


# ---------------------------------------------------------------- portfolio aggregates


def loan_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio summary of the ledger table, written as a one-row results table."""
    source = tables.table_path(data_dir, "loan_ledger")
    summary = L.portfolio_summary(tables.loans(spark, data_dir))
    return write_table(summary, result_path(spark, "loan_summary", source))


def analyse_ledger_file(spark: SparkSession, path: str, out: str, sep: str = ";") -> DataFrame:
    """Portfolio summary job over a delimited ledger file.

    Reads the file with every field as text (declared schema, one scan),
    drops blank lines, parses the decimal-comma numbers, and writes the
    one-row summary as a table at ``out``; returns the stored table.
    """
    loans = sources.typed_loans(sources.read_ledger_csv(spark, path, sep))
    return write_table(L.portfolio_summary(loans), out)


def load_ledger_files(spark: SparkSession, paths: str | Sequence[str], out: str, sep: str = ";") -> DataFrame:
    """Typed loans of delimited ledger files with their columns in any order, written as a table at ``out``."""
    return write_table(sources.typed_loans(sources.read_ledger_csv(spark, paths, sep)), out)


def loan_averages_by_weight(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[str] = ("principal", "total_due", "outstanding"),
    values: Sequence[str] = ("rate_pct", "term", "days_late"),
) -> DataFrame:
    """Portfolio averages of the value columns under each of the weight columns."""
    return L.averages_by_weight(tables.loans(spark, data_dir), weights, values)


def score_ledger_file(spark: SparkSession, path: str, out: str, sep: str = ";") -> DataFrame:
    """Score report job over a delimited ledger file, written as a table at ``out``."""
    loans = sources.typed_loans(sources.read_ledger_csv(spark, path, sep))
    return write_table(L.score_report(loans), out)


def loss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquent loans per loss value."""
    return L.loss_counts(tables.loans(spark, data_dir))


def reclassify_by_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad and good counts before and after reclassifying zero-loss bad payers."""
    return L.reclassify_by_loss(tables.loans(spark, data_dir))


def loss_ratio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per normalised business segment."""
    return L.loss_ratio_by(tables.loans(spark, data_dir), L.normalized_segment().alias("segment"))


def payer_profile(spark: SparkSession, data_dir: str, label: str = "bad") -> DataFrame:
    """Count and feature means per payer class."""
    return L.payer_profile(tables.loans(spark, data_dir), label)


def payer_trait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more common each trait is among bad payers, by lateness and by loss; written as a table."""
    source = tables.table_path(data_dir, "loan_ledger")

    def store(df: DataFrame) -> DataFrame:
        return write_table(df, result_path(spark, "payer_trait_steps", source))

    report = traits.payer_traits(tables.loans(spark, data_dir), store)
    return write_table(report, result_path(spark, "payer_traits", source))


def bad_payer_trait_combinations(spark: SparkSession, data_dir: str, least_share: float = 0.05) -> DataFrame:
    """Trait combinations common among the seasoned portfolio's bad payers, with their lift; written as a table."""
    source = tables.table_path(data_dir, "seasoned_loans")

    def store(df: DataFrame) -> DataFrame:
        return write_table(df, result_path(spark, "trait_combination_steps", source))

    report = traits.trait_combinations(tables.seasoned_loans(spark, data_dir), store, least_share)
    return write_table(report, result_path(spark, "trait_combinations", source))


def score_validation(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """Loans, bad rate and loss ratio per band of the new and the prior score."""
    return L.score_validation(tables.loans(spark, data_dir), width)


def score_crosstab(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """Loans and bad rate per (new-score band, prior-score band)."""
    return L.score_crosstab(tables.loans(spark, data_dir), width)


def loan_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket, weighted rate and term, and bad rate per normalised segment."""
    return L.metrics_by(tables.loans(spark, data_dir), L.normalized_segment().alias("segment"))


def loan_metrics_by_contract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly origination series by contract month."""
    return L.metrics_by(tables.loans(spark, data_dir), L.contract_month().alias("contract_month"))


def loan_score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate and mean new and prior scores per contract month."""
    return L.score_drift_by_month(tables.loans(spark, data_dir))


def loan_metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket, weighted rate and term, bad rate and loss ratio per region code."""
    return L.metrics_by(tables.loans(spark, data_dir), F.col("state_code"), with_loss_ratio=True)


def loan_metrics_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan metrics by segment, state and contract month with all subtotals, written as a table."""
    keys = {"segment": L.normalized_segment(), "state_code": F.col("state_code"), "contract_month": L.contract_month()}
    report = L.metrics_with_subtotals(tables.loans(spark, data_dir), keys)
    return write_table(report, result_path(spark, "loan_subtotals", tables.table_path(data_dir, "loan_ledger")))


# ---------------------------------------------------------------- quality


def loan_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable counts per ledger column, written as a table."""
    source = tables.table_path(data_dir, "loan_ledger")
    report = quality.loan_quality_report(tables.raw_ledger(spark, data_dir))
    return write_table(report, result_path(spark, "loan_quality", source))


def loan_duplicate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts filed more than once under different row indexes."""
    return quality.loan_duplicate_contracts(tables.raw_ledger(spark, data_dir))


# ---------------------------------------------------------------- sketches, searches, models


def approx_principal_quartiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate principal quartiles per normalised segment."""
    return sketches.principal_quartiles_by_segment(tables.loans(spark, data_dir))


def score_cutoff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score cutoff that best separates bad from good payers."""
    return search.score_cutoff_search(tables.loans(spark, data_dir))


def score_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid weight set whose score best separates loans with loss."""
    return search.score_weight_search(tables.loans(spark, data_dir))


def monotone_score_bands(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """Score bands merged until the bad rate rises with the score."""
    return search.monotone_score_bands(tables.loans(spark, data_dir), width)


def bad_payer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of the bad flag; every loan scored."""
    return models.bad_payer_model(tables.loans(spark, data_dir))


def loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of delinquent loans' loss ratio."""
    return models.loss_model(tables.loans(spark, data_dir))


def loan_expected_loss(spark: SparkSession, data_dir: str, start: date = date(2017, 1, 1)) -> DataFrame:
    """Chance of going bad and expected loss of the seasoned loans signed since ``start``, learned from earlier ones.

    The forecast is written as a table, and next to it how it compares with what happened.
    """
    source = tables.table_path(data_dir, "seasoned_loans")
    found = forecast.expected_loss(tables.seasoned_loans(spark, data_dir), start)
    stored = write_table(found, result_path(spark, "loan_expected_loss", source))
    write_table(forecast.loss_forecast_quality(stored), result_path(spark, "loan_expected_loss_quality", source))
    return stored.select("row_index", "total_due", "bad_probability", "expected_loss")


def payer_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-means risk profiles of borrowers with each cluster's bad rate."""
    return models.payer_clusters(tables.loans(spark, data_dir), k)
