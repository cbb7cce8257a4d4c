"""What each filter of a chain removes, in every order in which the chain could run.

Documents are first counted by which filters they fail: with five filters at
most 32 cells a part, however many documents there are. Each cell is then
folded along every order with higher-order functions, and the results of a
part's cells are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAKS = "[\\x20\\x09-\\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: str) -> dict[str, Column]:
    """Which of the filters A to D a text fails; a null text is an empty one.

    A: under 200 words. B: under half of the words are distinct. C: over 3% of
    the characters are capital letters A to Z. D: it holds one of # $ % & * |.
    Words stand between ASCII white space and are case-sensitive.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, WORD_BREAKS), lambda word: word != "")
    capitals = F.char_length(whole) - F.char_length(F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(whole),
        "D": whole.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, fails (array of letters), documents, good and toxic: documents counted by the filters they fail.

    ``docs`` has doc_id, text and lang (the part; null and empty are one),
    ``labels`` doc_id, quality and toxic. Filter E is failed by a text that a
    smaller doc_id has too, in any part. Of equal texts, only counts travel: no
    task holds all documents of a frequent text. A document labelled more than
    once is good or toxic if any label says so. Rows with a null doc_id have no
    label, and no smaller doc_id than theirs exists: equal ones pass E together.
    """
    conditions = text_failures("text")
    marked = docs.select(
        F.col("doc_id").alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in conditions.items()))).alias("fails"),
    )
    judged = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    cell = ["part", "digest", "fails", "good", "toxic"]
    rows = (
        marked.join(judged, "id", "left")
        .withColumns({name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")})
        .groupBy("id", *cell)
        .agg(F.count("*").alias("copies"))
    )
    # Null ids come first: the smallest id of a text and the rows that have it pass E.
    order = F.coalesce("id", F.lit(-(2**63)))
    texts = rows.groupBy(*cell).agg(
        F.sum("copies").alias("documents"), F.min(order).alias("first"), F.min_by("copies", order).alias("firsts")
    )
    smallest = F.min("first").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first") == smallest, F.col("firsts")).otherwise(0)
    split = F.array(
        F.struct(F.col("fails").alias("fails"), F.col("passing").alias("documents")),
        F.struct(F.array_append("fails", F.lit("E")).alias("fails"), (F.col("documents") - F.col("passing")).alias("documents")),
    )
    return (
        texts.withColumn("passing", passing)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "fails")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"),
        )
    )


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """part, filter_order, step and what the filter of that step does there, for every order of ``filters``.

    ``cells`` has part, fails (an array of letters), documents, good and toxic.
    Per part, order and step: kept after the step, removed by it, redundant
    (failing it, but removed before), unique_fails (failing this filter alone),
    good_lost and toxic_lost among the removed, and shapley, what the filter
    removes summed over all orders. Every part has all orders and steps, zeros
    included; without cells there is no row.
    """
    orders = F.lit(["".join(order) for order in permutations(filters)])

    def fold(order: Column) -> Column:
        """One struct per step, from a fold along ``order`` that knows whether the cell is still there."""

        def step(state: Column, number: Column) -> Column:
            letter = F.substring(order, number, F.lit(1))
            fails, alive = F.array_contains("fails", letter), state["alive"]
            removed = alive & fails

            def weighted(holds: Column, weight: str = "documents") -> Column:
                return F.when(holds, F.col(weight)).otherwise(F.lit(0).cast("long"))

            values = [
                weighted(alive & ~fails),
                weighted(removed),
                weighted(fails & ~alive),
                weighted(fails & (F.size("fails") == 1)),
                weighted(removed, "good"),
                weighted(removed, "toxic"),
            ]
            done = F.struct(order.alias("filter_order"), number.alias("step"), *(v.alias(c) for v, c in zip(values, COUNTS, strict=True)))
            return F.struct((alive & ~fails).alias("alive"), F.array_append(state["steps"], done).alias("steps"))

        kind = "array<struct<filter_order:string,step:int,%s>>" % ",".join(f"{name}:long" for name in COUNTS)
        start = F.struct(F.lit(True).alias("alive"), F.array().cast(kind).alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(filters))), start, step, lambda state: state["steps"])

    steps = cells.select("part", F.inline(F.flatten(F.transform(orders, fold))))
    summed = steps.groupBy("part", "filter_order", "step").agg(*(F.sum(name).alias(name) for name in COUNTS))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
