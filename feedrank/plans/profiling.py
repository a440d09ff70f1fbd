"""Profiles of the impression log: counts by day and by group, click-through rates, data quality
checks, correlations, approximate distinct counts and quantiles, and serving lookup tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank import sql
from feedrank.functions.children import list_length
from feedrank.functions.ratios import normalised_platform, safe_ratio
from feedrank.functions.time import instant_micros, micros, utc_date
from feedrank.plans.datasets import with_creation_dates
from feedrank.plans.features import affinity_flags
from feedrank.plans.log import load_log
from feedrank.schema import (
    AFFINITY_FEATURES,
    DAY_MICROS,
    KEY,
    LABEL,
    POST,
    SEQ,
    TIME,
    TRACKER_COLUMNS,
    TRACKER_FIELDS,
    USER,
    USER_FEATURES,
    WINDOWS,
)
from feedrank.sources.tables import read_impressions


def ctr(log: DataFrame, by: list) -> DataFrame:
    """views (rows), clicks (opened rows) and ctr = clicks / views per group."""
    return log.groupBy(*by).agg(F.count(F.lit(1)).alias("views"), F.count_if(F.col(LABEL)).alias("clicks")).withColumn(
        "ctr", safe_ratio(F.col("clicks"), F.col("views"))
    )


def click_through_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opened over displayed impressions for each platform value exactly as stored (null is a group)."""
    return ctr(load_log(spark, tables_dir), ["platform"])


def ctr_by_platform_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per UTC day and normalised platform (trimmed, lower-cased, 'unknown' when missing)."""
    log = load_log(spark, tables_dir)
    return ctr(log, [utc_date(TIME).alias("day"), normalised_platform("platform").alias("platform")])


def ctr_by_post_age_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate by post age in whole days; null and negative ages left out."""
    log = load_log(spark, tables_dir).where(F.col("post_age_in_minutes") >= 0)
    return ctr(log, [F.floor(F.col("post_age_in_minutes") / 1440).cast("long").alias("age_days")])


def ctr_by_user_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per combination of the viewer's mom / pregnant / trying flags (null is a value)."""
    return ctr(load_log(spark, tables_dir), ["user_is_mom", "user_is_pregnant", "user_is_trying"])


def ctr_by_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per combination of the three viewer-author children affinity flags."""
    log = load_log(spark, tables_dir).select(LABEL, *affinity_flags())
    return ctr(log, AFFINITY_FEATURES)


def post_exposure_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of counts: how many posts were shown exactly n times."""
    per_post = load_log(spark, tables_dir).groupBy(POST).agg(F.count(F.lit(1)).alias("impressions"))
    return per_post.groupBy("impressions").agg(F.count(F.lit(1)).alias("posts"))


def daily_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per UTC calendar day that has rows."""
    return load_log(spark, tables_dir).groupBy(utc_date(TIME).alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def impressions_by_creation_date(spark: SparkSession, tables_dir: str, since: str | None = None) -> DataFrame:
    """Impressions (not distinct posts) per post creation day, optionally from an inclusive first day."""
    rows = with_creation_dates(load_log(spark, tables_dir)).where(F.col("creation_date").isNotNull())
    if since:
        rows = rows.where(F.col("creation_date") >= F.to_date(F.lit(since[:10])))
    return rows.groupBy("creation_date").agg(F.count(F.lit(1)).alias("rows"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of the label in the deduplicated log."""
    return load_log(spark, tables_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers and distinct openers per UTC day."""
    log = load_log(spark, tables_dir)
    return log.groupBy(utc_date(TIME).alias("day")).agg(
        F.count_distinct(USER).alias("users"),
        F.count_distinct(F.when(F.col(LABEL), F.col(USER))).alias("openers"),
    )


def daily_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drift profile: open rate, mean post age and likes, picture share, missing-platform share."""
    log = load_log(spark, tables_dir)
    return log.groupBy(utc_date(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(LABEL).cast("double")).alias("open_rate"),
        F.avg(F.col("post_age_in_minutes").cast("double")).alias("mean_post_age_minutes"),
        F.avg(F.col("post_likes_count").cast("double")).alias("mean_post_likes"),
        F.avg(F.col("has_picture").cast("double")).alias("picture_share"),
        F.avg(F.col("platform").isNull().cast("double")).alias("null_platform_share"),
    )


def children_mismatches(log: DataFrame) -> DataFrame:
    """Rows whose stored children count differs from the length of the matching age list (null count always differs)."""
    sides = F.array(
        F.struct(
            F.lit("author").alias("side"),
            F.col("author_children_count").alias("stored_count"),
            list_length("author_children_age_month").alias("list_count"),
        ),
        F.struct(
            F.lit("user").alias("side"),
            F.col("user_children_count").alias("stored_count"),
            list_length("user_children_age_month").alias("list_count"),
        ),
    )
    pairs = log.select(*KEY, F.inline(sides))
    differs = F.col("stored_count").isNull() | (F.col("stored_count") != F.col("list_count").cast("long"))
    return pairs.where(differs)


def children_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions whose stored children counts disagree with the length of the age lists."""
    return children_mismatches(load_log(spark, tables_dir))


def invalid_values(raw: DataFrame) -> DataFrame:
    """Six rule-violation counts over the log as stored.

    'repeated_key' counts lines whose KEY appeared at a smaller ingest_seq; 'label_conflict'
    counts KEYs whose lines disagree on the label.  Both come from one per-KEY aggregate.
    """
    age = F.col("post_age_in_minutes")
    mismatch = F.col("author_children_count").isNull() | (
        F.col("author_children_count") != list_length("author_children_age_month").cast("long")
    )
    platform = F.col("platform")
    per_line = raw.agg(
        F.count_if(age < 0).alias("negative_post_age"),
        F.count_if(age.isNull()).alias("null_post_age"),
        F.count_if(mismatch).alias("author_count_mismatch"),
        F.count_if(platform.isNotNull() & ~platform.isin("ios", "android")).alias("unnormalised_platform"),
    )
    per_key = raw.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_lines"), F.min(F.col(LABEL).cast("int")).alias("_lo"), F.max(F.col(LABEL).cast("int")).alias("_hi")
    )
    keys = per_key.agg(
        F.coalesce(F.sum(F.col("_lines") - 1), F.lit(0)).alias("repeated_key"),
        F.count_if(F.col("_lo") != F.col("_hi")).alias("label_conflict"),
    )
    rules = ["negative_post_age", "null_post_age", "author_count_mismatch", "unnormalised_platform"]
    line_rows = per_line.select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in rules])))
    key_rows = keys.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in ["repeated_key", "label_conflict"]]))
    )
    return line_rows.unionByName(key_rows)


def invalid_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rule violations in the raw impression log."""
    return invalid_values(read_impressions(spark, tables_dir))


def _as_text(name: str, dtype: T.DataType) -> Column:
    """A value's identity as text, for counting distinct values of mixed-type columns together."""
    c = F.col(name)
    if isinstance(dtype, T.ArrayType):
        return F.when(c.isNotNull(), F.to_json(c))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, T.DoubleType):
        # 0.0 and -0.0 are one value.
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per tracker column: null count, exact distinct non-null count, numeric min and max (booleans 0/1).

    Null counts and ranges come from one plain aggregate.  Distinct counts unpivot the columns
    to (column, value) pairs and de-duplicate them map-side before the shuffle, so each
    column's distinct set is spread over tasks by value.
    """
    numeric = [n for n, t in TRACKER_FIELDS if isinstance(t, (T.BooleanType, T.LongType, T.DoubleType))]
    aggs = [F.count_if(F.col(n).isNull()).alias(f"_nulls_{i}") for i, n in enumerate(TRACKER_COLUMNS)]
    aggs += [F.min(F.col(n).cast("double")).alias(f"_min_{n}") for n in numeric]
    aggs += [F.max(F.col(n).cast("double")).alias(f"_max_{n}") for n in numeric]
    one = raw.agg(*aggs)
    stats = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column"),
                        F.col(f"_nulls_{i}").cast("long").alias("nulls"),
                        (F.col(f"_min_{n}") if n in numeric else F.lit(None).cast("double")).alias("min_value"),
                        (F.col(f"_max_{n}") if n in numeric else F.lit(None).cast("double")).alias("max_value"),
                    )
                    for i, n in enumerate(TRACKER_COLUMNS)
                ]
            )
        )
    )
    pairs = raw.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column"), _as_text(n, t).alias("value")) for n, t in TRACKER_FIELDS]))
    )
    distinct = pairs.where(F.col("value").isNotNull()).distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    return stats.join(distinct, on="column", how="left").select(
        "column", "nulls", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "min_value", "max_value"
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and numeric range of every tracker column of the raw log."""
    return profile_columns(read_impressions(spark, tables_dir))


CORRELATION_TYPES = (T.BooleanType, T.LongType, T.DoubleType)


def _pair_moments(columns: list[str], shifts: list[float]):
    """Per-partition co-moments of every column pair over rows where both are non-null."""

    def moments(batches):
        import numpy as np
        import pandas as pd

        k = len(columns)
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        shift = np.asarray(shifts)
        for batch in batches:
            raw = batch[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(raw)).astype("float64")
            x = np.where(m > 0, raw - shift, 0.0)
            n += m.T @ m
            sx += (x.T @ m)
            sxx += ((x * x).T @ m)
            sxy += x.T @ x
            for b in range(k):
                rows = m[:, b] > 0
                if rows.any():
                    sub = np.where(m[rows] > 0, raw[rows], np.nan)
                    with np.errstate(all="ignore"):
                        lo[:, b] = np.fmin(lo[:, b], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        hi[:, b] = np.fmax(hi[:, b], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame(
            {
                "a": a_idx.ravel(),
                "b": b_idx.ravel(),
                "n": n.ravel(),
                "sx": sx.ravel(),
                "sxx": sxx.ravel(),
                "sxy": sxy.ravel(),
                "lo": lo.ravel(),
                "hi": hi.ravel(),
            }
        )

    return moments


def correlations(log: DataFrame) -> DataFrame:
    """Pearson r for each pair of numeric or boolean tracker columns (strict lower triangle).

    Each task reduces its rows to small co-moment matrices with numpy (sums of x, x^2 and x*y
    and min/max over rows where both columns are non-null, values shifted by the column mean
    for accuracy); one tiny aggregation then adds the matrices up.  r is null when fewer than
    two rows hold both values or either column is constant on them.
    """
    cols = [n for n, t in TRACKER_FIELDS if isinstance(t, CORRELATION_TYPES)]
    values = log.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = values.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shifts = [float(means[c]) if means[c] is not None else 0.0 for c in cols]
    schema = "a int, b int, n double, sx double, sxx double, sxy double, lo double, hi double"
    parts = values.mapInPandas(_pair_moments(cols, shifts), schema)
    total = parts.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sxx").alias("sxx"), F.sum("sxy").alias("sxy"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
    )
    # Row (a, b) holds column a's sums over rows where b is also present; (b, a) holds b's.
    other = total.select(
        F.col("a").alias("b"), F.col("b").alias("a"), F.col("sx").alias("sy"), F.col("sxx").alias("syy"),
        F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"),
    )
    pairs = total.where(F.col("a") > F.col("b")).join(other, on=["a", "b"])
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    var_a = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_b = F.col("syy") - F.col("sy") * F.col("sy") / n
    constant = (F.col("lo") == F.col("hi")) | (F.col("lo_b") == F.col("hi_b"))
    r = F.when((n >= 2) & ~constant, F.try_divide(cov, F.sqrt(var_a * var_b)))
    names = F.array(*[F.lit(c) for c in cols])
    return pairs.select(
        F.element_at(names, F.col("a") + 1).alias("col_a"),
        F.element_at(names, F.col("b") + 1).alias("col_b"),
        # Rounding can put |r| a hair above 1; least/greatest skip nulls, so clamp only real values.
        F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"),
    )


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric or boolean columns of the deduplicated log."""
    return correlations(load_log(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per UTC day (HyperLogLog++, about 1% relative error)."""
    raw = read_impressions(spark, tables_dir)
    return raw.groupBy(utc_date(TIME).alias("day")).agg(F.approx_count_distinct(USER, rsd).cast("double").alias("users"))


def approx_distinct_viewers_per_post(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers of each post (HyperLogLog++, about 1% relative error)."""
    raw = read_impressions(spark, tables_dir)
    return raw.groupBy(POST).agg(F.approx_count_distinct(USER, rsd).cast("double").alias("viewers"))


def approx_post_view_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of impressions per post (rank error 1/accuracy)."""
    per_post = load_log(spark, tables_dir).groupBy(POST).agg(F.count(F.lit(1)).alias("views"))
    qs = [0.5, 0.9, 0.99]
    one = per_post.agg(F.percentile_approx("views", qs, accuracy).alias("_q"))
    return one.select(F.posexplode("_q").alias("_i", "views")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), F.col("views").cast("long")
    )


def approx_top_viewed_posts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Posts holding at least ``share`` of all impressions, with their counts.

    Counts per post come from a map-side-combined aggregate, so the shuffle carries one
    partial count per post and task; the result is exact, well inside the allowed error.
    """
    log = load_log(spark, tables_dir, stored=True)
    total = log.count()
    per_post = log.groupBy(POST).agg(F.count(F.lit(1)).alias("views"))
    return per_post.where(F.col("views") >= F.lit(share * total))


def latest_users(log: DataFrame) -> DataFrame:
    """Each viewer's newest row (ties: greatest post), with last_seen_at and the 16 other user features."""
    newest = log.groupBy(USER).agg(
        F.max_by(F.struct(F.col(TIME).alias("last_seen_at"), *USER_FEATURES), F.struct(TIME, POST)).alias("_last")
    )
    return newest.select(USER, "_last.last_seen_at", *[f"_last.{c}" for c in USER_FEATURES])


def latest_user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each viewer's most recent profile features, as a serving lookup table."""
    return latest_users(load_log(spark, tables_dir))


def latest_posts(log: DataFrame, end: str = "2023-02-02") -> DataFrame:
    """Per post: last_shown_at, counters from that row (ties: greatest viewer), views and opens over
    the last 1, 7 and 28 days before the end instant."""
    end_m = F.lit(instant_micros(end))
    m = micros(TIME)
    aggs = [
        F.max_by(
            F.struct(F.col(TIME).alias("last_shown_at"), "post_likes_count", "post_comments_count"),
            F.struct(TIME, USER),
        ).alias("_last")
    ]
    for name, days in WINDOWS.items():
        inside = (m >= end_m - F.lit(days * DAY_MICROS)) & (m < end_m)
        aggs += [F.count_if(inside).alias(f"views_{name}"), F.count_if(inside & F.col(LABEL)).alias(f"clicks_{name}")]
    per_post = log.groupBy(POST).agg(*aggs)
    return per_post.select(
        POST, "_last.last_shown_at", "_last.post_likes_count", "_last.post_comments_count",
        *[c for name in WINDOWS for c in (f"views_{name}", f"clicks_{name}")],
    )


def latest_post_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's latest counters and its views and opens over the last 1, 7 and 28 days of the log."""
    return latest_posts(load_log(spark, tables_dir))


# DuckDB SQL stating what the jobs above return, used by the tests.
def _ctr_sql(by: str, where: str = "true", source: str = "log") -> str:
    return f"""WITH {sql.LOG_CTE}, src AS (SELECT *, {sql.AFFINITY_COLUMNS} FROM {source})
SELECT {by}, count(*) AS views, count(*) FILTER (WHERE has_been_opened) AS clicks,
  CAST(count(*) FILTER (WHERE has_been_opened) AS DOUBLE) / count(*) AS ctr
FROM src WHERE {where} GROUP BY ALL"""


CTR_BY_PLATFORM_SQL = _ctr_sql("platform")
CTR_BY_PLATFORM_DAY_SQL = _ctr_sql(
    f"{sql.utc_date('tracker_created_at')} AS day, "
    "CASE WHEN platform IS NULL OR trim(lower(platform), ' \t\n\r') = '' THEN 'unknown' "
    "ELSE trim(lower(platform), ' \t\n\r') END AS platform"
)
CTR_BY_AGE_DAY_SQL = _ctr_sql("CAST(floor(post_age_in_minutes / 1440) AS BIGINT) AS age_days", "post_age_in_minutes >= 0")
CTR_BY_STAGE_SQL = _ctr_sql("user_is_mom, user_is_pregnant, user_is_trying")
CTR_BY_AFFINITY_SQL = _ctr_sql(sql.AFFINITY_NAMES)

EXPOSURE_HISTOGRAM_SQL = f"""WITH {sql.LOG_CTE}
SELECT impressions, count(*) AS posts FROM (SELECT trackable_id, count(*) AS impressions FROM log GROUP BY ALL) GROUP BY ALL"""

DAILY_ROWS_SQL = f"""WITH {sql.LOG_CTE}
SELECT {sql.utc_date("tracker_created_at")} AS day, count(*) AS rows FROM log GROUP BY ALL"""

CREATION_DAY_ROWS_SQL = f"""WITH {sql.LOG_CTE}
SELECT {sql.creation_date()} AS creation_date, count(*) AS rows FROM log
WHERE post_age_in_minutes IS NOT NULL GROUP BY ALL"""

LABEL_BALANCE_SQL = f"WITH {sql.LOG_CTE} SELECT has_been_opened, count(*) AS rows FROM log GROUP BY ALL"

DAILY_USERS_SQL = f"""WITH {sql.LOG_CTE}
SELECT {sql.utc_date("tracker_created_at")} AS day, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE has_been_opened) AS openers
FROM log GROUP BY ALL"""

DAILY_MEANS_SQL = f"""WITH {sql.LOG_CTE}
SELECT {sql.utc_date("tracker_created_at")} AS day, count(*) AS rows,
  avg(CAST(has_been_opened AS DOUBLE)) AS open_rate, avg(post_age_in_minutes) AS mean_post_age_minutes,
  avg(post_likes_count) AS mean_post_likes, avg(CAST(has_picture AS DOUBLE)) AS picture_share,
  avg(CAST(platform IS NULL AS DOUBLE)) AS null_platform_share
FROM log GROUP BY ALL"""

CHILDREN_MISMATCH_SQL = f"""WITH {sql.LOG_CTE},
sides AS (
  SELECT trackable_id, user_id, tracker_created_at, 'author' AS side, author_children_count AS stored_count,
    CAST(coalesce(len(author_children_age_month), 0) AS INTEGER) AS list_count FROM log
  UNION ALL
  SELECT trackable_id, user_id, tracker_created_at, 'user', user_children_count,
    CAST(coalesce(len(user_children_age_month), 0) AS INTEGER) FROM log)
SELECT * FROM sides WHERE stored_count IS NULL OR stored_count <> list_count"""

RULE_VIOLATIONS_SQL = """WITH keyed AS (
  SELECT count(*) AS lines, min(CAST(has_been_opened AS INT)) AS lo, max(CAST(has_been_opened AS INT)) AS hi
  FROM feed_impressions GROUP BY trackable_id, user_id, tracker_created_at)
SELECT 'negative_post_age' AS rule, count(*) FILTER (WHERE post_age_in_minutes < 0) AS rows FROM feed_impressions
UNION ALL SELECT 'null_post_age', count(*) FILTER (WHERE post_age_in_minutes IS NULL) FROM feed_impressions
UNION ALL SELECT 'author_count_mismatch', count(*) FILTER (
  WHERE author_children_count IS NULL OR author_children_count <> coalesce(len(author_children_age_month), 0)) FROM feed_impressions
UNION ALL SELECT 'unnormalised_platform', count(*) FILTER (
  WHERE platform IS NOT NULL AND platform NOT IN ('ios', 'android')) FROM feed_impressions
UNION ALL SELECT 'repeated_key', coalesce(sum(lines - 1), 0) FROM keyed
UNION ALL SELECT 'label_conflict', count(*) FILTER (WHERE lo <> hi) FROM keyed"""

LATEST_USER_SQL = f"""WITH {sql.LOG_CTE}
SELECT user_id, tracker_created_at AS last_seen_at, {sql.USER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tracker_created_at DESC, trackable_id DESC) AS _rn FROM log)
WHERE _rn = 1"""

_END = sql.us("2023-02-02")
LATEST_POST_SQL = f"""WITH {sql.LOG_CTE},
last AS (
  SELECT trackable_id, tracker_created_at AS last_shown_at, post_likes_count, post_comments_count FROM (
    SELECT *, row_number() OVER (PARTITION BY trackable_id ORDER BY tracker_created_at DESC, user_id DESC) AS _rn FROM log)
  WHERE _rn = 1),
counts AS (
  SELECT trackable_id, """ + ", ".join(
    f"count(*) FILTER (WHERE epoch_us(tracker_created_at) >= {_END - d * sql.DAY_US} AND epoch_us(tracker_created_at) < {_END}) AS views_{d}d, "
    f"count(*) FILTER (WHERE has_been_opened AND epoch_us(tracker_created_at) >= {_END - d * sql.DAY_US} AND epoch_us(tracker_created_at) < {_END}) AS clicks_{d}d"
    for d in (1, 7, 28)
) + """ FROM log GROUP BY ALL)
SELECT * FROM last JOIN counts USING (trackable_id)"""


_CORR_COLUMNS = [n for n, t in TRACKER_FIELDS if isinstance(t, (T.BooleanType, T.LongType, T.DoubleType))]
PAIR_CORRELATIONS_SQL = f"""WITH {sql.LOG_CTE}, v AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR_COLUMNS)} FROM log)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count({a} + {b}) >= 2
      AND min({a}) FILTER (WHERE {b} IS NOT NULL) < max({a}) FILTER (WHERE {b} IS NOT NULL)
      AND min({b}) FILTER (WHERE {a} IS NOT NULL) < max({b}) FILTER (WHERE {a} IS NOT NULL)
      THEN corr({a}, {b}) END AS r FROM v"""
    for i, a in enumerate(_CORR_COLUMNS)
    for b in _CORR_COLUMNS[:i]
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS column, count(*) FILTER (WHERE {n} IS NULL) AS nulls, count(DISTINCT {n}) AS distinct,
  {f"min(CAST({n} AS DOUBLE))" if isinstance(t, (T.BooleanType, T.LongType, T.DoubleType)) else "NULL::DOUBLE"} AS min_value,
  {f"max(CAST({n} AS DOUBLE))" if isinstance(t, (T.BooleanType, T.LongType, T.DoubleType)) else "NULL::DOUBLE"} AS max_value
FROM feed_impressions"""
    for n, t in TRACKER_FIELDS
)
