"""Traits of good and bad payers: how much more common each trait is among bad ones.

A trait is a text field's value or the quarter of the portfolio in which a
number falls. The quarters' bounds are exact quantiles, found by sorting the
distinct values over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfleet.functions import parse_decimal
from ledgerfleet.operators.loans import bad_flag, loss_flag, normalized_segment

NUMBER_TRAITS = ("principal", "rate_pct", "term", "company_debt", "declared_revenue", "prior_score", "company_age_years")
QUARTERS = (0.25, 0.5, 0.75)


def exact_quantiles(
    values: DataFrame, quantiles: tuple[float, ...], store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """trait, cuts: for each quantile q the smallest value with at least ceil(q * n) of the n values at or below it.

    ``values`` holds (trait, value) without NULLs. Distinct values are dealt
    out by range; only the range that holds a quantile is then added up, so no
    task sees all values of a trait. ``store`` writes a table and reads it back.
    """
    counted = values.groupBy("trait", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = store(counted.repartitionByRange("trait", "value").withColumn("range", F.spark_partition_id()))
    # A row per trait and task.
    sums = ranges.groupBy("trait", "range").agg(F.sum("n").alias("n"), F.min("value").alias("low"))
    by_trait = Window.partitionBy("trait")
    upto = by_trait.orderBy("low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = (
        sums.withColumns({"upto": F.sum("n").over(upto), "total": F.sum("n").over(by_trait)})
        .withColumn("q", F.explode(F.array(*map(F.lit, quantiles))))
        .withColumn("rank", F.ceil(F.col("q") * F.col("total")) - (F.col("upto") - F.col("n")))
        .filter((F.col("rank") > 0) & (F.col("rank") <= F.col("n")))
        .select("trait", "range", "q", "rank")
    )
    within = Window.partitionBy("trait", "q").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.join(wanted, ["trait", "range"])
        .withColumn("upto", F.sum("n").over(within))
        .filter(F.col("upto") >= F.col("rank"))
        .groupBy("trait", "q")
        .agg(F.min("value").alias("cut"))
        .groupBy("trait")
        .agg(F.collect_list("cut").alias("cuts"))
    )


def number_traits() -> dict[str, Column]:
    """The numeric traits of a typed loan by name."""
    return {name: F.col(name) for name in NUMBER_TRAITS} | {"company_age_years": parse_decimal(F.col("company_age_years"))}


def text_traits() -> dict[str, Column]:
    """The traits of a typed loan that are texts, by name."""
    return {"segment": normalized_segment(), "state_code": F.col("state_code")}


def trait_quarters(loans: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """trait, cuts: the bounds between the quarters of each numeric trait, over all loans that have it."""
    rows = F.array(*(F.struct(F.lit(name).alias("trait"), value.alias("value")) for name, value in number_traits().items()))
    measured = loans.select(F.inline(rows)).filter("value is not null")
    return store(exact_quantiles(measured, QUARTERS, store))


def trait_combinations(
    loans: DataFrame, store: Callable[[DataFrame], DataFrame], least_share: float = 0.05
) -> DataFrame:
    """Combinations of two or more traits that at least ``least_share`` of all bad payers have, and their lift.

    A combination is written as its 'trait=trait_group' parts in ascending
    order, joined by ' & '; a missing value is no trait. Loans without a bad flag count
    for the quarters only. ``lift`` is the share of bad loans that have the
    combination over that of good loans.

    Loans are first reduced to one row per set of traits. Each set is then
    unfolded into its combinations, at most 502 of nine traits, which are
    counted with partial sums in every task.
    """
    # One row per numeric trait.
    cuts = {trait: bounds for trait, bounds in trait_quarters(loans, store).collect()}

    def quarter(name: str, value: Column) -> Column:
        return (sum((F.lit(cut) < value).cast("int") for cut in cuts.get(name, [])) + F.lit(1)).cast("string")

    groups = text_traits() | {name: quarter(name, value) for name, value in number_traits().items()}
    present = text_traits() | number_traits()
    parts = F.array_compact(
        F.array(*(F.when(present[name].isNotNull(), F.concat(F.lit(f"{name}="), group)) for name, group in groups.items()))
    )
    payers = store(
        loans.select(F.array_sort(parts).alias("parts"), (bad_flag() == 1).alias("is_bad"))
        .filter("is_bad is not null")
        .groupBy("parts")
        .agg(F.count_if("is_bad").alias("bad_count"), F.count_if(~F.col("is_bad")).alias("good_count"))
    )
    empty = F.array(F.struct(F.lit("").alias("combination"), F.lit(0).alias("trait_count")))

    def joined(found: Column, part: Column) -> Column:
        """All combinations so far, and each of them with ``part``."""
        longer = F.transform(
            found,
            lambda c: F.struct(
                F.when(c["trait_count"] == 0, part).otherwise(F.concat(c["combination"], F.lit(" & "), part)).alias("combination"),
                (c["trait_count"] + 1).alias("trait_count"),
            ),
        )
        return F.concat(found, longer)

    every = F.filter(F.aggregate("parts", empty, joined), lambda c: c["trait_count"] > 1)
    all_bad, all_good = (payers.agg(F.sum(name)).scalar() for name in ("bad_count", "good_count"))
    return (
        payers.select(F.inline(every), "bad_count", "good_count")
        .groupBy("combination", "trait_count")
        .agg(F.sum("bad_count").alias("bad_count"), F.sum("good_count").alias("good_count"))
        .withColumn("share", F.try_divide("bad_count", all_bad))
        .filter((F.col("bad_count") > 0) & (F.col("share") >= least_share))
        .withColumn("lift", F.try_divide("share", F.try_divide("good_count", all_good)))
        .drop("share")
    )


def payer_traits(loans: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bad and other loans per label, trait and trait group, their shares, and the lift of the bad share.

    Label ``bad`` calls late payers bad, label ``loss`` those who cost a loss
    of 1 or more; loans without the flag are left out. A number's group is 1
    to 4 by quarter of the portfolio; missing values form a group NULL.
    """
    numbers, texts = number_traits(), text_traits()
    cuts = trait_quarters(loans, store)
    labels = F.array(
        F.named_struct(F.lit("label"), F.lit("bad"), F.lit("is_bad"), bad_flag() == 1),
        F.named_struct(F.lit("label"), F.lit("loss"), F.lit("is_bad"), loss_flag() >= 1),
    )
    traits = F.array(
        *(F.struct(F.lit(n).alias("trait"), F.lit(None).cast("double").alias("value"), v.alias("text")) for n, v in texts.items()),
        *(F.struct(F.lit(n).alias("trait"), v.alias("value"), F.lit(None).cast("string").alias("text")) for n, v in numbers.items()),
    )
    # Loans with one combination of flags and values are counted before the quarters are looked up.
    counted = (
        loans.select(F.explode(traits).alias("t"), labels.alias("labels"))
        .select("t.*", F.inline("labels"))
        .filter("is_bad is not null")
        .groupBy("label", "trait", "value", "text")
        .agg(F.count_if("is_bad").alias("bad_count"), F.count_if(~F.col("is_bad")).alias("good_count"))
    )
    quarter = F.size(F.filter("cuts", lambda cut: cut < F.col("value"))) + 1
    group = F.coalesce("text", F.when(F.col("value").isNotNull(), quarter.cast("string")))
    by_group = (
        counted.join(cuts, "trait", "left")
        .groupBy("label", "trait", group.alias("trait_group"))
        .agg(F.sum("bad_count").alias("bad_count"), F.sum("good_count").alias("good_count"))
    )
    whole = Window.partitionBy("label", "trait")
    shares = {
        f"{kind}_share": F.try_divide(F.col(f"{kind}_count"), F.sum(f"{kind}_count").over(whole)) for kind in ("bad", "good")
    }
    return by_group.withColumns(shares).withColumn("lift", F.try_divide("bad_share", "good_share"))
