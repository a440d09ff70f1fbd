"""Train, eval and test sets cut by time, with low-signal user pruning and exhaustive candidates.

Default bounds are inclusive UTC instants at midnight: train 2023-01-03..2023-01-25,
eval 2023-01-26..2023-01-27, and a test pool 2023-01-27..2023-02-01 whose requests are kept
from 2023-01-28.  A test request is an opened pool impression of a post created the day before;
its candidates are every post created that day and seen in the pool.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank import sql
from feedrank.functions.time import between_instants, creation_date, from_yesterday, instant, utc_date
from feedrank.operators.fanout import fanout_join
from feedrank.plans.log import load_log
from feedrank.schema import KEY, LABEL, POST, TIME, USER
from feedrank.session import output_dir
from feedrank.sources.sinks import write_table


@dataclass(frozen=True)
class SplitDates:
    train_start: str = "2023-01-03"
    train_end: str = "2023-01-25"
    eval_start: str = "2023-01-26"
    eval_end: str = "2023-01-27"
    pool_start: str = "2023-01-27"
    test_start: str = "2023-01-28"
    test_end: str = "2023-02-01"


DATES = SplitDates()
LOG = logging.getLogger("feedrank")
MIN_ROWS = 4


def time_split(log: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with start <= t <= end (inclusive instants)."""
    return log.where(between_instants(TIME, start, end))


def user_signal(split: DataFrame) -> DataFrame:
    """Rows and opens per user."""
    return split.groupBy(USER).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL)).alias("opens"))


def low_signal_users(split: DataFrame, max_rows: int = MIN_ROWS) -> DataFrame:
    """Users with at most max_rows rows and no open."""
    return user_signal(split).where((F.col("rows") <= max_rows) & (F.col("opens") == 0)).select(USER)


def drop_low_signal_users(split: DataFrame, max_rows: int = MIN_ROWS) -> DataFrame:
    """The split without the rows of users who have at most max_rows rows and never opened."""
    return split.join(low_signal_users(split, max_rows), on=USER, how="left_anti")


def kept_open_rate(split: DataFrame, max_rows: int = MIN_ROWS) -> float | None:
    """Share of opened rows among those that ``drop_low_signal_users`` keeps, from one row per user; None without any."""
    users = split.groupBy(USER).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL)).alias("opens"), F.count(LABEL).alias("labelled"))
    kept = users.where((F.col("rows") > max_rows) | (F.col("opens") > 0) | F.col(USER).isNull())
    return kept.agg(F.try_divide(F.sum("opens").cast("double"), F.sum("labelled").cast("double"))).first()[0]


def with_creation_dates(log: DataFrame) -> DataFrame:
    """creation_date of each row's post (from its age) and whether it is the day before the impression."""
    created = creation_date(TIME, "post_age_in_minutes")
    return log.withColumn("creation_date", created).withColumn("from_yesterday", from_yesterday(TIME, F.col("creation_date")))


def pool_rows(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    return with_creation_dates(time_split(log, dates.pool_start, dates.test_end))


def positives(pool: DataFrame) -> DataFrame:
    """Opened pool rows of a post created the day before."""
    return pool.where(F.col(LABEL) & F.col("from_yesterday"))


def daily_post_pool(pool: DataFrame) -> DataFrame:
    """Distinct (creation_date, post) among pool rows with a known creation date."""
    return pool.where(F.col("creation_date").isNotNull()).select("creation_date", POST).distinct()


def negative_rows(pos: DataFrame, pool_posts: DataFrame) -> DataFrame:
    """For each positive, one unopened row per pool post created the day before the positive's date.

    The positive's own post is included and two positives of one request emit the set twice.
    """
    left = pos.select(F.col(USER), F.col(TIME), F.date_sub(utc_date(TIME), 1).alias("_cand_date"))
    joined = fanout_join(left, pool_posts, [("_cand_date", "creation_date")])
    return joined.select(F.col(POST), F.col(USER), F.col(TIME), F.lit(False).alias(LABEL))


def candidate_negatives(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    pool = pool_rows(log, dates)
    return negative_rows(positives(pool), daily_post_pool(pool))


def negative_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unopened candidate rows for each opened impression of a post from the previous day (no cut at the test start)."""
    return candidate_negatives(load_log(spark, tables_dir))


def train_rows(log: DataFrame, dates: SplitDates = DATES, max_rows: int = MIN_ROWS) -> DataFrame:
    return drop_low_signal_users(time_split(log, dates.train_start, dates.train_end), max_rows).select(*KEY, LABEL)


def eval_rows(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    return time_split(log, dates.eval_start, dates.eval_end).select(*KEY, LABEL)


def test_rows(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """Positives and their exhaustive negatives from the test start (a multiset)."""
    pool = pool_rows(log, dates)
    pos = positives(pool)
    rows = pos.select(*KEY, LABEL).unionByName(negative_rows(pos, daily_post_pool(pool)))
    return rows.where(F.col(TIME) >= instant(dates.test_start))


def split_tables(log: DataFrame, dates: SplitDates = DATES, max_rows: int = MIN_ROWS) -> dict[str, DataFrame]:
    """KEY and label of the rows of each split, by its name."""
    return {"train": train_rows(log, dates, max_rows), "eval": eval_rows(log, dates), "test": test_rows(log, dates)}


def splits(log: DataFrame, dates: SplitDates = DATES, max_rows: int = MIN_ROWS) -> DataFrame:
    """All three splits in one table with a split column."""
    parts = [rows.select(F.lit(name).alias("split"), *KEY, LABEL) for name, rows in split_tables(log, dates, max_rows).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def split_summary(stored: DataFrame) -> DataFrame:
    """Rows and distinct users per split."""
    return stored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(USER).alias("users"))


def make_dataset(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, dates: SplitDates = DATES
) -> DataFrame:
    """Cut train, eval and test sets, write them as one table partitioned by split, and return it.

    The written table is re-read, so its row and user counts per split (split_summary) are
    cheap to report and later jobs start from stored rows.
    """
    path = output_dir(spark, "datasets", output_root)
    # One write per partition: a single one would first sort all rows of a task by split.
    for name, rows in split_tables(load_log(spark, tables_dir), dates).items():
        write_table(rows, f"{path}/split={name}")
    stored = spark.read.parquet(path)
    for row in split_summary(stored).collect():
        LOG.info("split %s: %d rows, %d users", row["split"], row["rows"], row["users"])
    return stored.select("split", *KEY, LABEL)


def post_creation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impression's post creation date (from its age) and whether it was created the calendar day before."""
    return with_creation_dates(load_log(spark, tables_dir)).select(
        *KEY, "post_age_in_minutes", "creation_date", "from_yesterday"
    )


def user_signal_counts(spark: SparkSession, tables_dir: str, dates: SplitDates = DATES) -> DataFrame:
    """Each user's impressions and opens in the training range, the input to pruning."""
    return user_signal(time_split(load_log(spark, tables_dir), dates.train_start, dates.train_end))


def user_open_total(spark: SparkSession, tables_dir: str, dates: SplitDates = DATES) -> DataFrame:
    """Each training-range impression with its user's total opens in the range."""
    split = time_split(load_log(spark, tables_dir), dates.train_start, dates.train_end)
    return with_user_opens(split)


def with_user_opens(split: DataFrame) -> DataFrame:
    """Each row with its user's opened-row count in the split.

    An aggregate joined back (rather than a window over the user) keeps a very active user
    from landing in one task: the aggregate combines map-side and the join can be split by
    adaptive skew handling or broadcast when the per-user table is small.
    """
    totals = split.groupBy(USER).agg(F.count_if(F.col(LABEL)).alias("sum_hbo"))
    return split.join(totals, on=USER, how="inner").select(*KEY, LABEL, "sum_hbo")


def pruning_counts(split: DataFrame, max_rows: int = MIN_ROWS) -> DataFrame:
    """Rows per label before and after dropping low-signal users, both labels always present."""
    dropped = low_signal_users(split, max_rows).withColumn("_dropped", F.lit(True))
    flagged = split.join(dropped, on=USER, how="left").select(LABEL, F.coalesce("_dropped", F.lit(False)).alias("_dropped"))
    counts = flagged.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("before"), F.count_if(~F.col("_dropped")).alias("after")
    )
    labels = split.sparkSession.createDataFrame([(False,), (True,)], f"{LABEL} boolean")
    return labels.join(counts, on=LABEL, how="left").select(
        LABEL, F.coalesce("before", F.lit(0)).alias("before"), F.coalesce("after", F.lit(0)).alias("after")
    )


def pruning_impact(spark: SparkSession, tables_dir: str, dates: SplitDates = DATES) -> DataFrame:
    """Label counts of the training range before and after dropping low-signal users."""
    return pruning_counts(time_split(load_log(spark, tables_dir), dates.train_start, dates.train_end))


def filter_reduction(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """Pool size, opened pool rows, positives, test rows and pool rows per positive, in one row."""
    pool = pool_rows(log, dates)
    tested = positives(pool).where(F.col(TIME) >= instant(dates.test_start))
    by_day = tested.groupBy(F.date_sub(utc_date(TIME), 1).alias("creation_date")).agg(F.count(F.lit(1)).alias("_positives"))
    posts = daily_post_pool(pool).groupBy("creation_date").agg(F.count(F.lit(1)).alias("_posts"))
    # Each positive is a test row itself, and so is every post of the day before it.
    made = F.col("_positives") * (1 + F.coalesce("_posts", F.lit(0)))
    tests = by_day.join(posts, on="creation_date", how="left").agg(F.coalesce(F.sum(made), F.lit(0)).alias("test_rows"))
    stats = pool.agg(
        F.count(F.lit(1)).alias("pool_rows"),
        F.count_if(LABEL).alias("opened_pool_rows"),
        F.count_if(F.col(LABEL) & F.col("from_yesterday")).alias("positives"),
    )
    return stats.join(tests).select(  # one row each

        "pool_rows",
        "opened_pool_rows",
        "positives",
        "test_rows",
        F.try_divide(F.col("pool_rows").cast("double"), F.col("positives").cast("double")).alias("reduction"),
    )


def test_filter_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the opened-yesterday filter shrinks the test pool, and the resulting test rows."""
    return filter_reduction(load_log(spark, tables_dir))


# DuckDB SQL stating what the jobs above return, used by the tests.
_TRAIN = sql.between("tracker_created_at", DATES.train_start, DATES.train_end)
_EVAL = sql.between("tracker_created_at", DATES.eval_start, DATES.eval_end)

CREATION_DATES_SQL = f"""WITH {sql.LOG_CTE}
SELECT trackable_id, user_id, tracker_created_at, post_age_in_minutes, {sql.creation_date()} AS creation_date,
  coalesce({sql.creation_date()} + 1 = {sql.utc_date("tracker_created_at")}, false) AS from_yesterday
FROM log"""

NEGATIVE_ROWS_SQL = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE}
SELECT pp.trackable_id, p.user_id, p.tracker_created_at, false AS has_been_opened
FROM positives p JOIN pool_posts pp ON pp.creation_date = {sql.utc_date("p.tracker_created_at")} - 1"""

SPLITS_SQL = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE},
train_range AS (SELECT * FROM log WHERE {_TRAIN}),
dropped AS (SELECT user_id FROM train_range GROUP BY user_id
            HAVING count(*) <= 4 AND count(*) FILTER (WHERE has_been_opened) = 0)
SELECT 'train' AS split, trackable_id, user_id, tracker_created_at, has_been_opened FROM train_range
WHERE user_id NOT IN (SELECT user_id FROM dropped)
UNION ALL
SELECT 'eval', trackable_id, user_id, tracker_created_at, has_been_opened FROM log WHERE {_EVAL}
UNION ALL
SELECT 'test', trackable_id, user_id, tracker_created_at, has_been_opened FROM (
  SELECT trackable_id, user_id, tracker_created_at, has_been_opened FROM positives
  UNION ALL
  SELECT pp.trackable_id, p.user_id, p.tracker_created_at, false
  FROM positives p JOIN pool_posts pp ON pp.creation_date = {sql.utc_date("p.tracker_created_at")} - 1)
WHERE epoch_us(tracker_created_at) >= {sql.us(DATES.test_start)}"""

USER_SIGNAL_SQL = f"""WITH {sql.LOG_CTE}
SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE has_been_opened) AS opens
FROM log WHERE {_TRAIN} GROUP BY user_id"""

USER_OPEN_TOTAL_SQL = f"""WITH {sql.LOG_CTE}
SELECT trackable_id, user_id, tracker_created_at, has_been_opened,
  count(*) FILTER (WHERE has_been_opened) OVER (PARTITION BY user_id) AS sum_hbo
FROM log WHERE {_TRAIN}"""

PRUNING_COUNTS_SQL = f"""WITH {sql.LOG_CTE},
r AS (SELECT * FROM log WHERE {_TRAIN}),
u AS (SELECT user_id, count(*) <= 4 AND count(*) FILTER (WHERE has_been_opened) = 0 AS dropped FROM r GROUP BY user_id),
labels AS (SELECT * FROM (VALUES (false), (true)) t(has_been_opened))
SELECT labels.has_been_opened,
  (SELECT count(*) FROM r WHERE r.has_been_opened = labels.has_been_opened) AS before,
  (SELECT count(*) FROM r JOIN u USING (user_id) WHERE NOT u.dropped AND r.has_been_opened = labels.has_been_opened) AS after
FROM labels"""

FILTER_REDUCTION_SQL = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE},
tests AS (
  SELECT tracker_created_at FROM positives
  UNION ALL
  SELECT p.tracker_created_at FROM positives p JOIN pool_posts pp ON pp.creation_date = {sql.utc_date("p.tracker_created_at")} - 1)
SELECT (SELECT count(*) FROM pool) AS pool_rows,
  (SELECT count(*) FROM pool WHERE has_been_opened) AS opened_pool_rows,
  (SELECT count(*) FROM positives) AS positives,
  (SELECT count(*) FROM tests WHERE epoch_us(tracker_created_at) >= {sql.us(DATES.test_start)}) AS test_rows,
  CAST((SELECT count(*) FROM pool) AS DOUBLE) / nullif((SELECT count(*) FROM positives), 0) AS reduction"""
