"""Trailing popularity features: views, opens and open ratio over the last 1, 7 and 28 days.

Post popularity has one row per distinct (post, instant) of the log; user-post popularity one
row per KEY.  Both count earlier log rows only (t - w <= t' < t), so rows at the same instant
never see each other and a label logged at or after t never leaks into the row at t.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank import sql
from feedrank.functions.ratios import open_ratio
from feedrank.functions.time import instant, utc_date
from feedrank.operators.trailing import CROWDED, crowded_keys, nested_trailing_counts, trailing_counts
from feedrank.plans.log import load_log
from feedrank.schema import (
    DAY_MICROS,
    HOUR_MICROS,
    KEY,
    LABEL,
    LOG_COLUMNS,
    POST,
    POST_POPULARITY,
    SEQ,
    TIME,
    USER,
    USER_POST_POPULARITY,
    WINDOWS,
    popularity_columns,
)
from feedrank.session import new_run_id, table_dir
from feedrank.sources.sinks import append_version, read_latest


def _window_micros(windows: Mapping[str, int]) -> dict[str, int]:
    return {name: days * DAY_MICROS for name, days in windows.items()}


def popularity(
    log: DataFrame,
    keys: list[str],
    prefix: str,
    windows: Mapping[str, int] = WINDOWS,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Trailing views / clicks / ratio per window for each distinct (keys, time) of the log."""
    counts = trailing_counts(log, keys, TIME, LABEL, _window_micros(windows), bucket_micros)
    cols = [*keys, TIME]
    for name in windows:
        views, clicks = F.col(f"_views_{name}"), F.col(f"_clicks_{name}")
        cols += [
            views.alias(f"{prefix}_last_{name}_views_count"),
            clicks.alias(f"{prefix}_last_{name}_clicks_count"),
            open_ratio(clicks, views).alias(f"{prefix}_last_{name}_ratio"),
        ]
    return counts.select(*cols)


def post_popularity_table(log: DataFrame, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """One row per distinct (trackable_id, tracker_created_at) with the post_last_{w} columns."""
    return popularity(log, [POST], "post", windows)


def user_post_popularity_table(log: DataFrame, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """One row per KEY with the user_post_last_{w} columns (counted per post and viewer)."""
    return popularity(log, [POST, USER], "user_post", windows).select(*KEY, *popularity_columns("user_post", windows))


def row_popularity(log: DataFrame, asked: Column | None = None, most: int = CROWDED) -> DataFrame:
    """ingest_seq of each log row (or of those ``asked`` for) with all its post and user-post popularity columns.

    The same figures as in the two tables above, for jobs that join both to the rows of the log: the
    narrow rows are shuffled once to be counted, and the short ingest_seq takes the place of KEY in the
    join.  Posts with more than ``most`` rows are counted by way of the tables, which spread them.
    """
    crowded = crowded_keys(log.dropna(subset=[POST]), [POST], most)
    usual = log if crowded is None else log.join(F.broadcast(crowded), on=POST, how="left_anti")
    counts = nested_trailing_counts(usual, SEQ, POST, USER, TIME, LABEL, _window_micros(WINDOWS), asked)
    cols = []
    for level, prefix in (("outer", "post"), ("inner", "user_post")):
        for name in WINDOWS:
            views, clicks = F.col(f"_{level}_views_{name}"), F.col(f"_{level}_clicks_{name}")
            cols += [views.alias(f"{prefix}_last_{name}_views_count"), clicks.alias(f"{prefix}_last_{name}_clicks_count"), open_ratio(clicks, views).alias(f"{prefix}_last_{name}_ratio")]
    found = counts.select(SEQ, *cols)
    if crowded is None:
        return found
    busy = log.join(F.broadcast(crowded), on=POST, how="left_semi")
    rows = (busy if asked is None else busy.where(asked)).select(SEQ, *KEY)
    tables = join_popularity(rows, post_popularity_table(busy), user_post_popularity_table(busy))
    return found.unionByName(tables.select(*found.columns))


def post_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 1/7/28-day views, opens and open ratio of each post before each moment it was shown."""
    return post_popularity_table(load_log(spark, tables_dir))


def user_post_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 1/7/28-day views, opens and open ratio of each viewer on each post before each impression."""
    return user_post_popularity_table(load_log(spark, tables_dir))


def stacked_windows(pop: DataFrame, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """Long form of a post popularity table: one row per window with only that window's columns filled."""
    columns, entries = popularity_columns("post", windows), []
    for name, days in windows.items():
        own = popularity_columns("post", {name: days})
        values = [(F.col(c) if c in own else F.lit(None).cast(pop.schema[c].dataType)).alias(c) for c in columns]
        entries.append(F.struct(F.lit(name).alias("window"), *values))
    # Each row is turned into one per window, so the table is made once.
    return pop.select(POST, TIME, F.inline(F.array(*entries))).select("window", POST, TIME, *columns)


def stack_popularity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack the per-window post popularity tables into one long table with a window column."""
    return stacked_windows(post_popularity_table(load_log(spark, tables_dir)))


def with_popularity(log: DataFrame) -> DataFrame:
    """Every log row with its post popularity (by post and instant) and user-post popularity (by KEY)."""
    joined = join_popularity(log, post_popularity_table(log), user_post_popularity_table(log))
    return joined.select(*LOG_COLUMNS, *POST_POPULARITY, *USER_POST_POPULARITY)


def join_popularity(rows: DataFrame, post: DataFrame, pair: DataFrame) -> DataFrame:
    """Rows of a log with both popularity tables joined to them, dealt out by KEY.

    The narrow tables are joined to each other first, so the wide rows are shuffled only once.
    The tables have about as many rows as the log, though few columns.  Judged by the size of the
    log's files they can look small enough to broadcast, so merge joins are asked for.
    """
    both = pair.join(post.hint("merge"), on=[POST, TIME], how="left")
    return rows.join(both.hint("merge"), on=KEY, how="left")


def enrich_with_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add all post and user-post trailing popularity columns to every impression of the log."""
    return with_popularity(load_log(spark, tables_dir))


def day_popularity(log: DataFrame, day: str, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """Post popularity rows of one UTC day, reading only the history the longest window needs.

    The filter on the history range reaches the scan, so a daily update reads about
    max(window) + 1 days of the log instead of all of it.
    """
    longest = max(windows.values())
    start = instant(day)
    history = log.where(
        (F.col(TIME) >= F.timestamp_micros(F.unix_micros(start) - F.lit(longest * DAY_MICROS)))
        & (F.col(TIME) < F.timestamp_micros(F.unix_micros(start) + F.lit(DAY_MICROS)))
    )
    return post_popularity_table(history, windows).where(utc_date(TIME) == F.to_date(F.lit(day[:10])))


def incremental_daily_popularity(
    spark: SparkSession, tables_dir: str, day: str = "2023-01-31", output_root: str | None = None
) -> DataFrame:
    """Compute one day's post popularity rows and make them day D of the stored popularity table.

    The stored table is partitioned by event_date and version; each run appends a new version
    of day D and readers take the newest version of every day, so a rerun replaces D without
    duplicating it and nothing stored is deleted.  A day without rows replaces its earlier rows too.
    """
    path = table_dir(spark, "post_popularity_by_day", output_root)
    rows = day_popularity(load_log(spark, tables_dir), day)
    rows = rows.withColumn("event_date", utc_date(TIME))
    replaced = spark.range(1).select(F.to_date(F.lit(day[:10])).alias("event_date"))
    append_version(rows, path, ["event_date"], new_run_id(), replaced)
    stored = read_latest(spark, path, ["event_date"], schema=rows.withColumn("version", F.lit("")).schema)
    return stored.where(F.col("event_date") == F.to_date(F.lit(day[:10]))).drop("event_date")


# DuckDB SQL stating what the jobs above return, used by the tests.
POST_TRAILING_COUNTS_SQL = f"""WITH {sql.LOG_CTE}, {sql.popularity_cte("pop", "post", [POST])}
SELECT * FROM pop"""

USER_POST_TRAILING_COUNTS_SQL = f"""WITH {sql.LOG_CTE}, {sql.popularity_cte("pop", "user_post", [POST, USER])}
SELECT * FROM pop"""

STACKED_WINDOWS_SQL = f"""WITH {sql.LOG_CTE}, {sql.popularity_cte("pop", "post", [POST])}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{w}' AS window, trackable_id, tracker_created_at, """
    + ", ".join(
        (c if c.startswith(f"post_last_{w}_") else f"NULL::{'DOUBLE' if c.endswith('ratio') else 'BIGINT'} AS {c}")
        for c in POST_POPULARITY
    )
    + " FROM pop"
    for w in WINDOWS
)

ENRICHED_LOG_SQL = f"""WITH {sql.LOG_CTE}, {sql.popularity_cte("pp", "post", [POST])},
{sql.popularity_cte("up", "user_post", [POST, USER])}
SELECT log.*, {", ".join("pp." + c for c in POST_POPULARITY)}, {", ".join("up." + c for c in USER_POST_POPULARITY)}
FROM log JOIN pp USING (trackable_id, tracker_created_at) JOIN up USING (trackable_id, user_id, tracker_created_at)"""

DAY_POPULARITY_SQL = f"""WITH {sql.LOG_CTE}, {sql.popularity_cte("pop", "post", [POST])}
SELECT * FROM pop WHERE {sql.utc_date("tracker_created_at")} = DATE '2023-01-31'"""
