"""Readers for the stored tables: the impression log, raw tracker lines and a stored click model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedrank.schema import LOG_COLUMNS

IMPRESSIONS = "feed_impressions"
LINES = "impression_lines"
WEIGHTS = "click_model_weights"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as <tables_dir>/<name>.parquet."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed impression log: ingest_seq plus the 39 tracker columns, in log order."""
    return read_table(spark, tables_dir, IMPRESSIONS).select(*LOG_COLUMNS)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tracker lines: line_id, source_file, received_at, line."""
    return read_table(spark, tables_dir, LINES).select("line_id", "source_file", "received_at", "line")


def read_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored linear click model, one row per term."""
    return read_table(spark, tables_dir, WEIGHTS)
