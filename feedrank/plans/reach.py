"""Reach of the feed over any span of days, answered from one stored summary per day.

People and posts seen on several days count once in a span, so daily counts can't be added up.  Each
summary therefore keeps two sketches (HyperLogLog) that can be merged.  A dashboard reads a few
kilobytes per day and never the log.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.ratios import safe_ratio
from feedrank.functions.time import utc_date
from feedrank.plans.log import load_log
from feedrank.schema import LABEL, POST, TIME, USER
from feedrank.session import new_run_id, output_dir
from feedrank.sources.sinks import append_version, read_latest

FIRST_DAY, LAST_DAY = "2023-01-01", "2023-02-01"
#: Sketches have 2 to this power registers: estimates have a standard error of about 0.7 %.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "day date, views long, clicks long, users binary, posts binary, version string"


def store_days(log: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Stores the summaries of all days of the log, or replaces those of some days only.

    A day named in ``days`` that has no rows any more loses its summary.
    """
    rows = log.select(utc_date(TIME).alias("day"), USER, POST, LABEL)
    replaced = None
    if days is not None:
        replaced = log.sparkSession.createDataFrame([(day,) for day in days], "day string").select(F.to_date("day").alias("day"))
        rows = rows.where(F.col("day").isin([F.to_date(F.lit(day)) for day in days]))
    summary = rows.groupBy("day").agg(F.count("*").alias("views"), F.count_if(LABEL).alias("clicks"),
                                      F.hll_sketch_agg(USER, SKETCH_SIZE).alias("users"), F.hll_sketch_agg(POST, SKETCH_SIZE).alias("posts"))
    append_version(summary, path, ["day"], new_run_id(), replaced)


def all_spans(spark: SparkSession, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Every pair first_day <= last_day within two days, both included."""
    start = date.fromisoformat(first_day)
    days = [start + timedelta(days=n) for n in range((date.fromisoformat(last_day) - start).days + 1)]
    return spark.createDataFrame([(a, b) for a in days for b in days if a <= b], "first_day date, last_day date")


def reach(spark: SparkSession, path: str, spans: DataFrame) -> DataFrame:
    """Views, clicks, click-through rate, and about how many users and posts, for each span of days (first_day, last_day)."""
    spans = spans.select("first_day", "last_day").distinct()
    each = spans.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = each.join(read_latest(spark, path, ["day"], schema=SUMMARY_SCHEMA), "day").groupBy("first_day", "last_day").agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in ("users", "posts")])
    found = spans.join(merged, ["first_day", "last_day"], "left").fillna(0, ["views", "clicks", "users", "posts"])
    return found.select("first_day", "last_day", "views", "clicks", safe_ratio(F.col("clicks"), F.col("views")).alias("ctr"), "users", "posts")


def reach_by_period(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Stores a summary of each day of the log and answers every span of its days from them."""
    path = output_dir(spark, "daily_reach", output_root)
    store_days(load_log(spark, tables_dir), path)
    return reach(spark, path, all_spans(spark))
