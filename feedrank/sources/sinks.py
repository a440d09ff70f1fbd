"""Writers.  Nothing is ever overwritten or deleted: new tables go to fresh folders, and
long-lived tables grow by appending versioned partitions that readers resolve to the latest.

Which versions exist is kept in a small table beside the data, written after it.  A version
thus counts only once it is whole, and one without rows can replace one that had some.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new zstd-compressed Parquet table at path, optionally partitioned; fails if path already holds one."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether path holds a Parquet table with files; storage faults are raised, not taken for a missing table.

    A pattern may match several tables, such as those of all runs of a job.
    """
    try:
        spark.read.option("recursiveFileLookup", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def _versions_path(path: str) -> str:
    return f"{path.rstrip('/')}.versions"


def append_version(df: DataFrame, path: str, partition_by: list[str], version: str, replaced: DataFrame | None = None) -> None:
    """Append df as a new version of the partitions it holds (partitioned by partition_by, then version).

    ``replaced`` names partitions (their partition_by columns) that this version replaces even if
    df has no row for them.  Versions must sort in write order (run ids and attempt ids do);
    earlier versions stay on storage and are hidden by ``read_latest``.
    """
    spark = df.sparkSession
    df.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(*partition_by, VERSION).parquet(path)
    parts = [] if replaced is None else [replaced.select(*partition_by)]
    if table_exists(spark, path):
        parts.append(spark.read.parquet(path).where(F.col(VERSION) == version).select(*[F.col(c).cast(df.schema[c].dataType) for c in partition_by]))
    for part in parts:
        part.distinct().withColumn(VERSION, F.lit(version)).coalesce(1).write.mode("append").parquet(_versions_path(path))


def read_latest(spark: SparkSession, path: str, partition_by: list[str], where=None, schema=None) -> DataFrame:
    """The rows of the newest version of each partition of a versioned table.

    ``where`` (a condition on partition columns) limits what is listed and read.  ``schema`` lets a
    table be read that doesn't exist yet, or of which no version has had any rows: it has none.
    """
    if schema is not None and not table_exists(spark, _versions_path(path)):
        return spark.createDataFrame([], schema).drop(VERSION)
    stored = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if where is not None:
        stored = stored.where(where)
    latest = spark.read.parquet(_versions_path(path)).groupBy(*partition_by).agg(F.max(VERSION).alias(VERSION))
    return stored.join(latest, on=[*partition_by, VERSION], how="left_semi").drop(VERSION)
