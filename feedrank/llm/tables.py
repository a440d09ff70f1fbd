"""Reading corpus tables, and storing results between the steps of an operator."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.session import materialize

__all__ = ["materialize", "read", "release_memory", "texts"]

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text only; a null text counts as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def release_memory() -> None:
    """Gives memory that this Python worker has freed back to the system.

    Workers outlive their tasks, and the allocators would keep hundreds of megabytes for them.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
