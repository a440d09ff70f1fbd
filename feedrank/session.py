"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set (a folder every executor can reach).  In local mode an unset
    value is filled with a fresh temporary folder so single-machine runs work out of the box.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running feedrank jobs on a cluster")
    root = tempfile.mkdtemp(prefix="feedrank-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable: point the context at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """A unique, time-ordered id for one run of a job (sorts by start time)."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_dir(spark: SparkSession, name: str, output_root: str | None = None) -> str:
    """Folder of a long-lived table: output_root/name, or under the shared checkpoint folder."""
    base = output_root.rstrip("/") if output_root else f"{checkpoint_root(spark)}/feedrank-tables"
    return f"{base}/{name}"


def output_dir(spark: SparkSession, job: str, output_root: str | None = None) -> str:
    """A fresh folder for one run of a job, <table_dir>/run=<run id>.

    Every run writes into a folder that did not exist before, so no earlier output is ever
    replaced or removed; the newest run folder holds the current result.
    """
    return f"{table_dir(spark, job, output_root)}/run={new_run_id()}"


def materialize(df):
    """Checkpoint df into the shared checkpoint folder and return the stored copy.

    Used between the stages of composed jobs: the plan after it starts from stored rows, so
    it stays small to analyse, and a lost executor costs a re-read rather than a recompute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df):
    """Write df as compressed Parquet into a fresh folder under the shared checkpoint folder and return the stored rows.

    As ``materialize``, for tables with many rows or columns: checkpoints hold each row in full,
    several hundred bytes for one with all features, and later reads take every column.  How the
    rows were partitioned and sorted is not kept.
    """
    path = output_dir(df.sparkSession, "stages")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
