"""Connected components of links between documents, and the search for links that still join two of them."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerfleet.llm.workers import ScratchTables, likely_among

BLOCK_ROWS = 1000
TASK_ROWS = 2000


def components(links: DataFrame) -> DataFrame:
    """id, component (its smallest reachable id) for every id in ``links`` (a, b).

    Each round merges every id into the neighbour that comes first in a random
    order, and that one's choice in turn, and keeps the links between the merged
    ids. Rounds grow with the logarithm of the longest chain, whatever its ids
    are: a chain of 1000 takes about seven. A hub's links are reduced to one row
    per task before they are dealt out.
    """
    spark = links.sparkSession
    tables = ScratchTables(spark, "components")
    left = tables.store(links.filter("a <> b").select("a", "b").distinct(), "links-0")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("id")).agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        earlier = F.struct(F.xxhash64("b"), "b") < F.struct(F.xxhash64("id"), "id")
        chosen = tables.store(first.select("id", F.when(earlier, F.col("b")).otherwise(F.col("id")).alias("next")), f"chosen-{len(rounds)}")
        merged = tables.store(
            chosen.join(chosen.toDF("next", "into"), "next").select("id", "into"), f"merged-{len(rounds)}"
        )
        rounds.append(merged)
        left = tables.store(
            left.join(merged.toDF("a", "new_a"), "a")
            .join(merged.toDF("b", "new_b"), "b")
            .filter("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            f"links-{len(rounds)}",
        )
        tables.drop(f"chosen-{len(rounds) - 1}", f"links-{len(rounds) - 1}")
    if not rounds:
        return spark.createDataFrame([], "id long, component long")

    found = rounds.pop()
    while rounds:  # from the last round, which has the fewest ids, back to the first
        last = found.toDF("into", "last")
        found = rounds.pop().join(last, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    found = tables.store(found, "found")
    smallest = found.groupBy("into").agg(F.min("id").alias("component"))
    return tables.store(found.join(smallest, "into").select("id", "component"), "components")


def _dealt(parts: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), (F.col(parts) - 1).cast("int")))


Block = pd.DataFrame


def links_between_components(
    members: DataFrame,
    points: DataFrame,
    texts: DataFrame,
    percent: int,
    screen: Callable[[Block, Block], tuple[np.ndarray, np.ndarray]],
    search: Callable[[Block, Block], list[tuple[int, int]]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Links (a, b) that join components within groups of documents that may be similar.

    ``members`` has group (the smallest id in it, which all others have been compared
    with already), id, component and size (of the document's set),
    ``points`` and ``texts`` what ``screen`` and ``search`` need of each id. Members
    of one component need not meet, so the group's largest component stays where it
    is, and only the members outside it, the strays, are brought to the others. Sets
    whose sizes differ by more than ``percent`` allows don't meet either. Both sides
    are dealt into blocks of about ``block_rows``: a group of any size is spread over
    tasks, and one stray copies no other member.

    Both functions get the strays and the others of a block (id, component and the
    details). ``screen`` tells which rows of each may have a link at all; only their
    texts are fetched. ``search`` returns the links. Of a stray's links to one
    component, one is enough.
    """
    tables = ScratchTables(members.sparkSession, "open-groups")
    members = members.filter("id <> group")
    sizes = members.groupBy("group", "component").agg(F.count("*").alias("size"))
    open_groups = (
        sizes.groupBy("group")
        .agg(F.max_by("component", "size").alias("main"), F.count("*").alias("components"))
        .filter("components > 1")
        .select("group", "main")
    )
    open_groups = tables.store(open_groups, "groups")
    # Sizes in steps of the least ratio: linked sets are at most one step apart.
    step = F.floor(F.log(F.col("size").cast("double")) * ((1 - 1e-9) / math.log(100 / min(percent, 99))))
    everyone = tables.store(
        members.join(open_groups, "group").select("group", "main", "id", "component", step.alias("step")), "members"
    )
    strays = everyone.filter("component <> main").withColumn(
        "step", F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1))
    )

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("group", "step").agg(F.ceil(F.count("*") / block_rows).alias(name))

    cells = tables.store(blocks(everyone, "parts").join(blocks(strays, "stray_parts"), ["group", "step"]), "cells")
    columns = ["group", "step", "id", "component"]
    rows = (
        everyone.join(cells, ["group", "step"])
        .select(*columns, F.lit(False).alias("stray"), _dealt("parts").alias("part"), _every("stray_parts").alias("stray_part"))
        .unionByName(
            strays.join(cells, ["group", "step"]).select(
                *columns, F.lit(True).alias("stray"), _every("parts").alias("part"), _dealt("stray_parts").alias("stray_part")
            )
        )
    )
    rows = tables.store(rows, "dealt")
    cell, names = ["group", "step", "part", "stray_part"], rows.columns

    def by_cell(dealt: DataFrame, details: DataFrame, compare: Callable[[Block, Block], pd.DataFrame], schema: StructType | str) -> DataFrame:
        """``compare`` applied to the strays and the others of every cell, with many small cells in a task."""
        tasks = -(-dealt.count() // TASK_ROWS) or 1

        def run(task: pd.DataFrame) -> pd.DataFrame:
            found = []
            for _, block in task.groupby(cell, sort=False):
                asking, held = block[block["stray"]], block[~block["stray"]]
                if len(asking) and len(held):
                    found.append(compare(asking, held))
            return pd.concat(found) if found else pd.DataFrame()

        # Comparing takes longer than its few bytes suggest, so the number of tasks is set here.
        task = F.pmod(F.xxhash64(*cell), F.lit(tasks))
        return dealt.join(details, "id").withColumn("task", task).repartition(tasks, "task").groupBy("task").applyInPandas(run, schema)

    def screened(asking: Block, held: Block) -> pd.DataFrame:
        near = screen(asking, held)
        return pd.concat([asking[near[0]], held[near[1]]])[names]

    def searched(asking: Block, held: Block) -> pd.DataFrame:
        return pd.DataFrame(search(asking, held), columns=["a", "b"]).astype("int64")

    near = tables.store(by_cell(rows, points, screened, rows.schema), "near")
    wanted = tables.store(near.select("id").distinct(), "near-ids")
    return tables.store(by_cell(near, likely_among(texts, "id", wanted), searched, "a long, b long"), "links")
