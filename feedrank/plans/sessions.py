"""What to show next: the posts that users most often opened right after another one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.functions.time import micros, utc_date
from feedrank.operators.ranking import top_k
from feedrank.plans.log import load_log
from feedrank.plans.nightly import FEED_DAY, TEST_DAYS
from feedrank.schema import HOUR_MICROS, LABEL, POST, TIME, USER
from feedrank.session import materialize, table_dir
from feedrank.sources.serving import look_up_stored, store_for_lookup

NEXT_POST = "next_trackable_id"
SESSION_GAP_MICROS = HOUR_MICROS // 2
TOP_K = 10


def steps(log: DataFrame) -> DataFrame:
    """post, next post and day of every step: two posts that one user opened one after the other, at most half an hour apart.

    A user's opened rows are ordered by time, ties by post.  They are compared within each hour, and
    the first of an hour with the last of the hour before, so that a very active user's rows are
    spread over many tasks; rows further apart make no step anyway.
    """
    opened = log.where(LABEL).select(USER, F.floor(micros(TIME) / HOUR_MICROS).alias("hour"), F.struct(TIME, POST).alias("row"))
    last = opened.groupBy(USER, (F.col("hour") + 1).alias("hour")).agg(F.max("row").alias("last"))
    within = F.lag("row").over(Window.partitionBy(USER, "hour").orderBy("row"))
    pairs = opened.withColumn("before", within).join(last, [USER, "hour"], "left").withColumn("before", F.coalesce("before", "last"))
    near = micros(F.col("row")[TIME]) - micros(F.col("before")[TIME]) <= SESSION_GAP_MICROS
    found = pairs.where(near & (F.col("row")[POST] != F.col("before")[POST]))
    return found.select(F.col("before")[POST].alias(POST), F.col("row")[POST].alias(NEXT_POST), utc_date(F.col("row")[TIME]).alias("day"))


def next_posts(taken: DataFrame, days: Sequence[str], k: int = TOP_K) -> DataFrame:
    """day, post, position, next post, steps and share: the k most frequent next posts, from the steps before each day."""
    daily = taken.groupBy(POST, NEXT_POST, F.col("day").alias("taken")).agg(F.count("*").alias("steps"))
    known = daily.withColumn("day", F.explode(F.array(*[F.to_date(F.lit(day)) for day in days]))).where("taken < day")
    counted = materialize(known.groupBy("day", POST, NEXT_POST).agg(F.sum("steps").alias("steps")))
    totals = counted.groupBy("day", POST).agg(F.sum("steps").alias("all"))
    best = top_k(counted, ["day", POST], [F.desc("steps"), F.asc(NEXT_POST)], k)
    return best.join(totals, ["day", POST]).select("day", POST, "position", NEXT_POST, "steps", (F.col("steps") / F.col("all")).alias("share"))


def next_post_recommendations(spark: SparkSession, tables_dir: str, day: str = FEED_DAY, output_root: str | None = None) -> DataFrame:
    """For each post, the ten posts that users most often opened right after it before ``day``; stored for lookup by post."""
    path = table_dir(spark, "next_posts", output_root)
    store_for_lookup(next_posts(steps(load_log(spark, tables_dir)), [day]).drop("day"), day, POST, path)
    return stored_next_posts(spark, path, day)


def stored_next_posts(spark: SparkSession, path: str, day: str, post: str | None = None) -> DataFrame:
    """A day's stored recommendations, or those of one post."""
    return look_up_stored(spark, path, day, f"{POST} string, position int, {NEXT_POST} string, steps long, share double", POST, post)


def backtest(log: DataFrame, days: Sequence[str], k: int = TOP_K) -> DataFrame:
    """One row per day: how often the next post that a user opened was recommended, and how often it was just a popular one.

    The recommendations of all days come from one count of steps by day.
    """
    taken = materialize(steps(log))
    listed = [F.to_date(F.lit(day)) for day in days]
    cases = taken.where(F.col("day").isin(listed)).groupBy("day", POST, NEXT_POST).agg(F.count("*").alias("cases"))
    shown = materialize(next_posts(taken, days, k))
    covered = shown.select("day", POST).distinct().withColumn("covered", F.lit(1))
    opens = log.where(LABEL).groupBy(F.date_add(utc_date(TIME), 1).alias("day"), F.col(POST).alias(NEXT_POST)).agg(F.count("*").alias("opens")).where(F.col("day").isin(listed))
    popular = top_k(opens, ["day"], [F.desc("opens"), F.asc(NEXT_POST)], k, "place").select("day", NEXT_POST, "place")
    placed = (cases.join(shown.select("day", POST, NEXT_POST, "position"), ["day", POST, NEXT_POST], "left")
              .join(covered, ["day", POST], "left").join(F.broadcast(popular), ["day", NEXT_POST], "left"))  # k rows a day

    def total(value: Column) -> Column:
        return F.sum(F.col("cases") * value)

    sums = placed.groupBy("day").agg(
        F.sum("cases").alias("cases"), total(F.coalesce("covered", F.lit(0))).alias("covered"), total(F.col("position").isNotNull().cast("int")).alias("hits"),
        (total(F.coalesce(1 / F.col("position"), F.lit(0.0))) / F.sum("cases")).alias(f"map_at_{k}"), (total(F.coalesce(1 / F.col("place"), F.lit(0.0))) / F.sum("cases")).alias(f"popular_map_at_{k}"))
    every = log.sparkSession.createDataFrame([(day,) for day in days], "day string").select(F.to_date("day").alias("day"))
    return every.join(sums, "day", "left").fillna(0, ["cases", "covered", "hits"])


def next_post_backtest(spark: SparkSession, tables_dir: str, days: Sequence[str] = TEST_DAYS) -> DataFrame:
    """Replays the next-post recommendations over the test days, beside showing the day before's most opened posts."""
    return backtest(load_log(spark, tables_dir, stored=True), days)
