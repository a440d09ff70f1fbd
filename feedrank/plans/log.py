"""The deduplicated impression log and simple views of it.

The tracker log can hold one impression (KEY = post, viewer, instant) on several lines: exact
repeats and re-sent lines whose open flag changed.  Every downstream job works on the log with
one row per KEY, the first logged line winning even when a later line says opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.functions.time import utc_date
from feedrank import sql
from feedrank.operators.dedup import keep_first_of_repeats
from feedrank.schema import KEY, LABEL, LOG_COLUMNS, POST, SEQ, TIME, TRACKER_COLUMNS, USER
from feedrank.session import ensure_checkpoint_dir, output_dir
from feedrank.sources.sinks import write_table
from feedrank.sources.tables import read_impressions


#: Files that a stored day is spread over.
FILES_PER_DAY = 4


def deduplicated_log(raw: DataFrame) -> DataFrame:
    """One row per KEY: the line with the smallest ingest_seq, all 40 columns unchanged."""
    return keep_first_of_repeats(raw, KEY, [SEQ]).select(*LOG_COLUMNS)


def load_log(spark: SparkSession, tables_dir: str, stored: bool = False) -> DataFrame:
    """The deduplicated log read from <tables_dir>/feed_impressions.parquet.

    ``stored=True`` writes it as Parquet first, for jobs that read the log in several branches:
    each branch then reads only its own columns and the row groups its filters leave.
    """
    log = deduplicated_log(read_impressions(spark, tables_dir))
    if not stored:
        return log
    path = output_dir(spark, "deduplicated_log")
    write_table(log, path)
    return spark.read.parquet(path)


def dedup_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the impression log to one row per KEY, keeping the first logged line."""
    return load_log(spark, tables_dir)


def sorted_impressions(log: DataFrame) -> DataFrame:
    """Position 1..n of each log row by time, ties by ingest_seq (the order windows read the log in).

    A global numbering without funnelling rows through one task: a range-partitioned sort,
    each row's index within its sorted partition, then per-partition offsets from a table of
    one row per partition.  The sorted rows are checkpointed so both passes see the same
    partition boundaries.
    """
    ensure_checkpoint_dir(log.sparkSession)
    ranked = (
        log.select(SEQ, *KEY)
        .orderBy(F.col(TIME).asc(), F.col(SEQ).asc())
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_local"),
        )
        .checkpoint()
    )
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return ranked.join(F.broadcast(offsets), on="_pid").select(
        (F.col("_offset") + F.col("_local") + 1).alias("position"), SEQ, *KEY
    )


def sort_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order the deduplicated log by time; position is a global 1..n numbering."""
    return sorted_impressions(load_log(spark, tables_dir))


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The n lines with the smallest ingest_seq (a top-n, planned as a partial limit per task)."""
    return raw.orderBy(F.col(SEQ).asc()).limit(n)


def preview_impressions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n lines of the impression log in logged order."""
    return preview(read_impressions(spark, tables_dir), n)


def tidy(log: DataFrame) -> DataFrame:
    """Drop the sequence, maternity-stage and reports columns; order the rest by name, label last."""
    keep = sorted(c for c in TRACKER_COLUMNS if c not in {LABEL, "author_maternity_stage", "direct_reports_count"})
    return log.select(*keep, LABEL)


def tidy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop redundant columns of the deduplicated log and order the rest by name with the label last."""
    return tidy(load_log(spark, tables_dir))


def busiest_pair(raw: DataFrame) -> DataFrame:
    """The (user, post) pair with the most lines; ties to the smallest user_id, then trackable_id."""
    counts = raw.groupBy(USER, POST).agg(F.count(F.lit(1)).alias("_lines"))
    return counts.orderBy(F.col("_lines").desc(), F.col(USER).asc(), F.col(POST).asc()).limit(1).select(USER, POST)


def history_of(raw: DataFrame, user: str | None = None, post: str | None = None) -> DataFrame:
    """All lines of one user on one post, repeats included; by default the busiest pair."""
    if user is not None and post is not None:
        return raw.where((F.col(USER) == F.lit(user)) & (F.col(POST) == F.lit(post)))
    pair = busiest_pair(raw)
    return raw.join(F.broadcast(pair), on=[USER, POST], how="left_semi")


def user_post_history(spark: SparkSession, tables_dir: str, user: str | None = None, post: str | None = None) -> DataFrame:
    """All logged impressions of one user on one post, for inspecting a single history."""
    return history_of(read_impressions(spark, tables_dir), user, post).select(*LOG_COLUMNS)


def write_by_day(log: DataFrame, path: str) -> None:
    """Store the log partitioned by event_date (UTC date of the impression), in a new folder.

    Each day is written by a few tasks, which keeps its files few and large.
    """
    dated = log.withColumn("event_date", utc_date(TIME))
    write_table(dated.repartition("event_date", F.pmod(F.xxhash64(*KEY), F.lit(FILES_PER_DAY))), path, ["event_date"])


def partition_report(stored: DataFrame) -> DataFrame:
    """Rows, opened rows, distinct users and posts per event_date partition."""
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL)).alias("opened"),
        F.count_distinct(USER).alias("users"),
        F.count_distinct(POST).alias("posts"),
    )


def write_log_by_day(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the deduplicated log partitioned by UTC event date and report what each partition holds."""
    path = output_dir(spark, "log_by_day", output_root)
    write_by_day(load_log(spark, tables_dir), path)
    return partition_report(spark.read.parquet(path))


# DuckDB SQL stating what the jobs above return, used by the tests.
FIRST_LINE_PER_KEY_SQL = f"WITH {sql.LOG_CTE} SELECT * FROM log"

TIME_ORDERED_POSITIONS_SQL = f"""WITH {sql.LOG_CTE}
SELECT row_number() OVER (ORDER BY epoch_us(tracker_created_at), ingest_seq) AS position,
  ingest_seq, trackable_id, user_id, tracker_created_at FROM log"""

FIRST_FIVE_LINES_SQL = "SELECT * FROM feed_impressions ORDER BY ingest_seq LIMIT 5"

BUSIEST_PAIR_HISTORY_SQL = """WITH pair AS (
  SELECT user_id, trackable_id FROM feed_impressions GROUP BY ALL
  ORDER BY count(*) DESC, user_id, trackable_id LIMIT 1)
SELECT f.* FROM feed_impressions f JOIN pair USING (user_id, trackable_id)"""

PARTITION_REPORT_SQL = f"""WITH {sql.LOG_CTE}
SELECT {sql.utc_date("tracker_created_at")} AS event_date, count(*) AS rows,
  count(*) FILTER (WHERE has_been_opened) AS opened, count(DISTINCT user_id) AS users,
  count(DISTINCT trackable_id) AS posts
FROM log GROUP BY ALL"""

TIDY_SQL = f"""WITH {sql.LOG_CTE}
SELECT {", ".join(sorted(c for c in TRACKER_COLUMNS if c not in {LABEL, "author_maternity_stage", "direct_reports_count"}))},
  has_been_opened FROM log"""
