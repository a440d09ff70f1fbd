"""Live aggregates updated by the ingest stream: hourly click-through rate and post popularity.

Both are callbacks of ``IngestBatches``: they see only the impressions a batch newly stored
(each KEY once, from its first-arrived line) and append their rows as a new attempt of the
batch id; readers take the newest attempt, so a replayed batch gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.functions.time import hour_start, micros
from feedrank.operators.trailing import counts_on_arrival
from feedrank.schema import DAY_MICROS, KEY, LABEL, POST, TIME, USER, WINDOWS
from feedrank.session import new_run_id
from feedrank.sources.sinks import append_version, read_latest
from feedrank.streaming.ingest import IngestBatches, read_line_stream, run_ingest

LATENESS_DAYS = 10


class HourlyCtr:
    """Per batch: views and clicks of the new impressions per UTC hour of impression time.

    Lateness is measured on each line, from its impression to its receipt, so a line with a wrong
    future date can't make others late.  Totals per hour are the sum of the batch rows.
    """

    def __init__(self, root: str, lateness_days: int = LATENESS_DAYS):
        self.path = f"{root}/ctr_by_batch"
        self.lateness = lateness_days * DAY_MICROS

    def __call__(self, new: DataFrame, batch_id: int, handler: IngestBatches) -> None:
        in_time = new.where(micros("received_at") - micros(TIME) <= F.lit(self.lateness))
        counts = in_time.groupBy(hour_start(TIME).alias("window_start")).agg(
            F.count(F.lit(1)).alias("views"), F.count_if(F.col(LABEL)).alias("clicks")
        )
        append_version(counts.withColumn("batch_id", F.lit(batch_id)), self.path, ["batch_id"], new_run_id())

    def result(self, spark: SparkSession) -> DataFrame:
        rows = read_latest(spark, self.path, ["batch_id"], schema="window_start timestamp, views long, clicks long, batch_id long, version string")
        totals = rows.groupBy("window_start").agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
        return totals.select(
            "window_start",
            F.col("views").cast("long"),
            F.col("clicks").cast("long"),
            F.try_divide(F.col("clicks").cast("double"), F.col("views").cast("double")).alias("ctr"),
        )


class LivePopularity:
    """Per batch: each new impression's post popularity as known when its line arrived.

    Impressions of earlier batches come from the stored log, read only for the posts and event
    dates the batch needs; those of the same batch count if their line arrived earlier.
    """

    def __init__(self, root: str, windows: dict[str, int] = WINDOWS):
        self.path = f"{root}/live_popularity"
        self.windows = {name: days * DAY_MICROS for name, days in windows.items()}
        self.longest_days = max(windows.values())

    def __call__(self, new: DataFrame, batch_id: int, handler: IngestBatches) -> None:
        spark = new.sparkSession
        new = new.select("line_id", "received_at", *KEY, LABEL, "event_date")
        first, last = new.agg(F.min(F.unix_date("event_date")), F.max(F.unix_date("event_date"))).first()
        if first is None:
            return
        earlier = handler.earlier_log(spark, batch_id, (first - self.longest_days - 1, last))
        rows = counts_on_arrival(new, earlier, POST, TIME, LABEL, ["received_at", "line_id"], self.windows)
        out = [F.col("line_id"), *KEY]
        for name in self.windows:
            out += [F.col(f"_views_{name}").alias(f"views_{name}"), F.col(f"_clicks_{name}").alias(f"clicks_{name}")]
        append_version(rows.select(*out).withColumn("batch_id", F.lit(batch_id)), self.path, ["batch_id"], new_run_id())

    def result(self, spark: SparkSession) -> DataFrame:
        counts = "".join(f"views_{name} long, clicks_{name} long, " for name in self.windows)
        schema = f"line_id long, {POST} string, {USER} string, {TIME} timestamp, {counts}batch_id long, version string"
        return read_latest(spark, self.path, ["batch_id"], schema=schema).drop("batch_id")


def streaming_ctr(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Hourly click-through rate from a tracker-line stream; resumable from <root>/checkpoint."""
    ctr = HourlyCtr(root)
    run_ingest(read_line_stream(spark, landing_dir, files_per_trigger), IngestBatches(root, (ctr,)), f"{root}/checkpoint")
    return ctr.result(spark)


def streaming_popularity(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Post popularity as known at each line's arrival, from a tracker-line stream."""
    live = LivePopularity(root)
    run_ingest(read_line_stream(spark, landing_dir, files_per_trigger), IngestBatches(root, (live,)), f"{root}/checkpoint")
    return live.result(spark)
