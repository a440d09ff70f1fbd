"""The feature groups and the wide feature table.

Four groups, eight tables: base (viewer and post attributes as logged), extra (viewer-author
children affinity), post popularity (1d, 7d, 28d) and user-post popularity (1d, 7d, 28d).
The wide table has one row per log KEY.  Popularity history is the whole log, whatever the
split, so a feature at t only ever counts rows before t.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank import sql
from feedrank.functions.children import age_years, eldest_is_older, same_age_children, same_age_month_children
from feedrank.plans.log import load_log
from feedrank.plans.popularity import post_popularity_table, row_popularity
from feedrank.schema import (
    AFFINITY_FEATURES,
    FEATURE_COLUMNS,
    FEATURE_GROUPS,
    KEY,
    LABEL,
    POST,
    POST_BASE_FEATURES,
    SEQ,
    TIME,
    USER_FEATURES,
    WINDOWS,
    popularity_columns,
)
from feedrank.session import output_dir
from feedrank.sources.sinks import write_table


def base_features(log: DataFrame) -> DataFrame:
    """KEY plus the 17 viewer and 11 post columns as logged."""
    return log.select(*KEY, *USER_FEATURES, *POST_BASE_FEATURES)


def affinity_flags() -> list:
    return [
        same_age_children("author_children_age_year", "user_children_age_month").alias(AFFINITY_FEATURES[0]),
        same_age_month_children("author_children_age_month", "user_children_age_month").alias(AFFINITY_FEATURES[1]),
        eldest_is_older("author_children_age_year", "user_children_age_month").alias(AFFINITY_FEATURES[2]),
    ]


def extra_features(log: DataFrame) -> DataFrame:
    """KEY plus the three affinity flags; null lists count as empty, so flags are never null."""
    return log.select(*KEY, *affinity_flags())


def wide_features(log: DataFrame, keep_label: bool = False) -> DataFrame:
    """One row per KEY with all 49 features (and the label when asked).

    Base and affinity columns are projections of the log row itself, so only its popularity is
    joined, by ingest_seq.
    """
    return with_features(log, row_popularity(log)).select(*KEY, *FEATURE_COLUMNS, *([LABEL] if keep_label else []))


def with_features(log: DataFrame, known: DataFrame, how: str = "left") -> DataFrame:
    """Log rows with their features; ``known`` holds popularity, and any other columns, by ingest_seq.

    The log's rows are wide and ``known`` is narrow, so only ``known`` is held in memory and nothing is sorted.
    """
    rows = log.select(SEQ, *KEY, *USER_FEATURES, *POST_BASE_FEATURES, *affinity_flags(), LABEL)
    return rows.join(known.hint("shuffle_hash"), on=SEQ, how=how)


def select_feature_groups(features: DataFrame, groups: list[str]) -> DataFrame:
    """KEY plus the columns of the chosen groups, in registry order; names starting '__' are left out."""
    wanted = {c for g in groups for c in FEATURE_GROUPS[g] if not c.startswith("__")}
    return features.select(*KEY, *[c for c in FEATURE_COLUMNS if c in wanted])


def build_features(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the eight feature-group tables and the wide feature table; return the wide table.

    The wide table is made from the stored log and the popularity of its rows.  All tables with one
    row per impression are projections of it; those of post popularity are of a stored post table.
    """
    root = output_dir(spark, "features", output_root)
    write_table(load_log(spark, tables_dir), f"{root}/log")
    log = spark.read.parquet(f"{root}/log")
    write_table(wide_features(log), f"{root}/features")
    wide = spark.read.parquet(f"{root}/features")
    write_table(post_popularity_table(log), f"{root}/post_popularity")
    post = spark.read.parquet(f"{root}/post_popularity")

    write_table(base_features(wide), f"{root}/base_features")
    write_table(wide.select(*KEY, *AFFINITY_FEATURES), f"{root}/extra_features")
    write_table(wide.select(*KEY, *popularity_columns("user_post", WINDOWS)), f"{root}/user_post_popularity")
    for name, days in WINDOWS.items():
        write_table(post.select(POST, TIME, *popularity_columns("post", {name: days})), f"{root}/post_popularity_{name}")
        write_table(wide.select(*KEY, *popularity_columns("user_post", {name: days})), f"{root}/user_post_popularity_{name}")
    return wide


def children_years(log: DataFrame) -> DataFrame:
    return log.select(*KEY, "user_children_age_month", age_years("user_children_age_month").alias("user_children_age_year"))


def children_age_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's children's ages converted from months to whole years."""
    return children_years(load_log(spark, tables_dir))


# DuckDB SQL stating what the jobs above return, used by the tests.
CHILDREN_YEARS_SQL = f"""WITH {sql.LOG_CTE}
SELECT trackable_id, user_id, tracker_created_at, user_children_age_month,
  list_transform(user_children_age_month, lambda m: CAST(floor(m / 12) AS DOUBLE)) AS user_children_age_year FROM log"""
