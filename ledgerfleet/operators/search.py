"""Score calibration searches: cutoff, weight grid and monotone bands.

All three work on score histograms. A bounded score (0-1000 by default)
has at most 1001 distinct values, so once loans are counted per score (a
distributed aggregation with partial combine) everything else runs on a
table whose size is fixed by the score range, not by the data.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfleet.operators.loans import (
    SCORE_CEILING,
    SCORE_FLOOR,
    bad_flag,
    loss_flag,
    with_risk_fields,
)

# The task functions below run in executors' Python workers. Shipping this
# module by value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_cutoff_search(loans: DataFrame, lo: int = SCORE_FLOOR, hi: int = SCORE_CEILING) -> DataFrame:
    """The cutoff with the largest Kolmogorov-Smirnov gap between bad and good payers.

    For each integer cutoff c in [lo, hi], ``ks = share of bad loans scoring
    >= c - share of good loans scoring >= c``. Ties go to the smallest cutoff.
    """
    risk = with_risk_fields(loans).filter(F.col("bad").isNotNull() & F.col("new_score").isNotNull())
    hist = risk.groupBy(F.col("new_score").alias("cutoff")).agg(
        F.count_if(F.col("bad") == 1).alias("_bad"),
        F.count_if(F.col("bad") == 0).alias("_good"),
    )
    spark: SparkSession = loans.sparkSession
    cutoffs = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("cutoff"))
    # The score range bounds this table to hi - lo + 1 rows, so the
    # unpartitioned windows below sort at most that many rows.
    from_top = Window.orderBy(F.col("cutoff").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    above = (
        cutoffs.join(hist, "cutoff", "left")
        .fillna(0, ["_bad", "_good"])
        .withColumn("bad_above", F.sum("_bad").over(from_top))
        .withColumn("good_above", F.sum("_good").over(from_top))
        .withColumn("_bad_total", F.sum("_bad").over(everything))
        .withColumn("_good_total", F.sum("_good").over(everything))
        .withColumn(
            "ks",
            F.when(
                (F.col("_bad_total") > 0) & (F.col("_good_total") > 0),
                F.col("bad_above") / F.col("_bad_total") - F.col("good_above") / F.col("_good_total"),
            ),
        )
    )
    best = Window.orderBy(F.col("ks").desc_nulls_last(), F.col("cutoff").asc())
    return (
        above.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select("cutoff", "bad_above", "good_above", "ks")
    )


def weight_grid(
    delay_steps: Sequence[int] = range(1, 21),
    debt_steps: Sequence[int] = range(0, 34, 3),
    loss_steps: Sequence[int] = range(0, 11),
) -> list[tuple[int, int, int]]:
    """Grid steps (k, j, m) for weights k/20 (delay), j/100 (debt) and m/2 (loss)."""
    return [(k, j, m) for k in delay_steps for j in debt_steps for m in loss_steps]


_HISTOGRAM_SCHEMA = "set_id int, scores array<int>, positives array<long>, negatives array<long>"
_AUC_SCHEMA = "set_id int, auc double"


def _score_histograms(grid: list[tuple[int, int, int]], lo: int, hi: int, chunk: int = 2048):
    """Map step: one row per weight set with this task's score histograms.

    Scores follow the bounded-score rule in double precision, in the same
    order of operations as the column expressions: ``w1*d + w2*c + w3*l``,
    clamped to ``[lo, hi]`` and truncated; a missing debt scores ``lo``.
    Each row lists the scores that occur (above ``lo``) with their counts of
    positives and negatives, so a task's output follows the loans it scores
    and never exceeds the grid times the score range.
    """
    steps = np.array(grid, dtype=np.float64)
    delay_w = steps[:, 0] / 20.0
    debt_w = steps[:, 1] / 100.0
    loss_w = steps[:, 2] / 2.0
    width = hi - lo + 1
    offsets = np.arange(len(grid), dtype=np.int64)[:, None] * width

    def counts(days, debt, loss):
        raw = delay_w[:, None] * days[None, :] + debt_w[:, None] * debt[None, :] + loss_w[:, None] * loss[None, :]
        score = np.trunc(np.minimum(float(hi), np.maximum(float(lo), raw)))
        score = np.where(np.isnan(debt)[None, :], float(lo), score).astype(np.int64) - lo
        return np.bincount((offsets + score).ravel(), minlength=len(grid) * width)

    def run(batches):
        pos = np.zeros(len(grid) * width, dtype=np.int64)
        neg = np.zeros(len(grid) * width, dtype=np.int64)
        for pdf in batches:
            for start in range(0, len(pdf), chunk):
                part = pdf.iloc[start : start + chunk]
                days = part["days_late"].to_numpy(dtype=np.float64)
                debt = part["company_debt"].to_numpy(dtype=np.float64, na_value=np.nan)
                loss = part["loss"].to_numpy(dtype=np.float64)
                positive = loss >= 1
                if positive.any():
                    pos += counts(days[positive], debt[positive], loss[positive])
                if (~positive).any():
                    neg += counts(days[~positive], debt[~positive], loss[~positive])
        if pos.any() or neg.any():
            pos, neg = pos.reshape(len(grid), width), neg.reshape(len(grid), width)
            scores = [np.flatnonzero(total) for total in pos + neg]
            yield pd.DataFrame(
                {
                    "set_id": np.arange(len(grid), dtype=np.int32),
                    "scores": [found.astype(np.int32) for found in scores],
                    "positives": [own[found] for own, found in zip(pos, scores)],
                    "negatives": [own[found] for own, found in zip(neg, scores)],
                }
            )

    return run


def _merge_auc(batches, width: int):
    """Reduce step: add up the histograms of each weight set and compute its AUC.

    Histograms are summed as they arrive, so memory holds one pair of
    arrays per weight set of this partition, not the rows of every task.
    """
    totals: dict[int, np.ndarray] = {}
    for pdf in batches:
        for set_id, scores, positives, negatives in zip(*(pdf[name] for name in pdf.columns)):
            total = totals.setdefault(set_id, np.zeros((2, width), np.int64))
            total[0, scores] += positives
            total[1, scores] += negatives
    ids, aucs = [], []
    for set_id, (pos, neg) in totals.items():
        n_pos, n_neg = int(pos.sum()), int(neg.sum())
        below = np.cumsum(neg) - neg
        wins = float(np.sum(pos * (below + 0.5 * neg)))
        ids.append(set_id)
        aucs.append(wins / (n_pos * n_neg) if n_pos > 0 and n_neg > 0 else None)
    yield pd.DataFrame({"set_id": pd.Series(ids, dtype="int32"), "auc": pd.Series(aucs, dtype="float64")})


def score_weight_search(
    loans: DataFrame,
    delay_steps: Sequence[int] = range(1, 21),
    debt_steps: Sequence[int] = range(0, 34, 3),
    loss_steps: Sequence[int] = range(0, 11),
    lo: int = SCORE_FLOOR,
    hi: int = SCORE_CEILING,
) -> DataFrame:
    """The weight set whose score best separates loans with a loss from those without.

    Separation is the AUC: the probability that a random positive (loss
    >= 1) scores above a random negative, ties counting one half. It runs
    as one map/reduce: each task scores its loans under every weight set of
    the grid with a vectorised kernel and emits one histogram row per set;
    Spark shuffles the rows by weight set, and each reduce task sums the
    histograms of its sets and computes their AUC. Ties between sets go to
    the smallest delay, then debt, then loss weight.
    """
    grid = weight_grid(delay_steps, debt_steps, loss_steps)
    base = (
        loans.withColumns({"bad": bad_flag(), "loss": loss_flag()})
        .filter(F.col("bad").isNotNull() & F.col("loss").isNotNull())
        .select("days_late", "company_debt", "loss")
    )
    auc = (
        base.mapInPandas(_score_histograms(grid, lo, hi), _HISTOGRAM_SCHEMA)
        .repartition("set_id")
        .mapInPandas(lambda batches: _merge_auc(batches, hi - lo + 1), _AUC_SCHEMA)
    )
    spark = loans.sparkSession
    sets = spark.createDataFrame(
        [(i, float(k) / 20.0, float(j) / 100.0, float(m) / 2.0) for i, (k, j, m) in enumerate(grid)],
        "set_id int, delay_weight double, debt_weight double, loss_weight double",
    )
    # The grid is ordered by delay, then debt, then loss step, so the set id
    # breaks ties in that order. The window sorts one row per weight set.
    best = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("set_id"))
    return (
        sets.join(auc, "set_id", "left")
        .withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select("delay_weight", "debt_weight", "loss_weight", "auc")
    )


MONOTONE_BANDS_SCHEMA = "band_from long, band_to long, loan_count long, bad_count long, bad_rate double"


def _pool_adjacent_violators(stats: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent bands until bad rates never fall as the band rises."""
    blocks: list[list[int]] = []  # [band_from, band_to, loans, bad]
    for row in stats.sort_values("band").itertuples(index=False):
        blocks.append([int(row.band), int(row.band), int(row.loan_count), int(row.bad_count)])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] > blocks[-1][3] * blocks[-2][2]:
            top = blocks.pop()
            blocks[-1][1] = top[1]
            blocks[-1][2] += top[2]
            blocks[-1][3] += top[3]
    out = pd.DataFrame(blocks, columns=["band_from", "band_to", "loan_count", "bad_count"])
    out["bad_rate"] = out["bad_count"] / out["loan_count"]
    return out


def monotone_score_bands(loans: DataFrame, width: int = 100) -> DataFrame:
    """Score bands merged by pool-adjacent-violators so bad rates rise with the score.

    Loans are counted per band by a distributed aggregation; the merge then
    runs over the band table, which has at most (score range / width) + 1
    rows, in a single pandas group.
    """
    risk = with_risk_fields(loans).filter(F.col("bad").isNotNull() & F.col("new_score").isNotNull())
    stats = risk.groupBy(F.floor(F.col("new_score") / F.lit(float(width))).alias("band")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(F.col("bad") == 1).alias("bad_count"),
    )
    return stats.groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda pdf: _pool_adjacent_violators(pdf), MONOTONE_BANDS_SCHEMA
    )
