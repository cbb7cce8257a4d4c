"""Where jobs publish their result tables and streams keep theirs.

The results folder is the session setting ``ledgerfleet.results.dir`` when
present, else the session's warehouse folder; on a cluster it must name
shared storage. Each run of a job writes to a new folder, so runs never
overwrite each other and earlier results stay readable. A stream's tables
and its checkpoint share one folder, so they are kept or lost together.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerfleet import __version__

RESULTS_DIR_KEY = "ledgerfleet.results.dir"


def results_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(RESULTS_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder; None where no context is exposed (Spark Connect)."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _context_checkpoint_dir(spark)
    if not configured:
        configured = f"{results_dir(spark)}/_checkpoints"
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the session a checkpoint folder when the cluster names none."""
    if spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark):
        return
    try:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    except Exception:
        # Sessions without a SparkContext (Spark Connect) take the folder from
        # the server's spark.checkpoint.dir.
        pass


def input_tag(*paths: str) -> str:
    """A short stable tag of the inputs and the library version.

    Outputs of different inputs never mix, and a new version of the library
    starts its own result tables and stream checkpoints instead of resuming
    state written by an older one.
    """
    return hashlib.sha1("\n".join((__version__, *paths)).encode()).hexdigest()[:12]


def result_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """A new location for result table ``name`` computed from ``inputs``; later runs sort after earlier ones."""
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    return f"{results_dir(spark)}/{name}/{input_tag(*inputs)}/{run}"


def stream_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The lasting folder of a job's stream over ``inputs``: its tables and its checkpoint."""
    return f"{results_dir(spark)}/streams/{job}/{input_tag(*inputs)}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, where nothing may be yet, and return the table.

    Returning a fresh read of the written table cuts the lineage: callers
    chain further work onto stored data instead of recomputing the job.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Write ``df`` into a lasting partitioned table, replacing only the partitions it holds, and return the table.

    Re-running a job for some partitions replaces them instead of appending
    a second copy, and leaves the other partitions alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)
