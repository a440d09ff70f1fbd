"""Reading out feed experiments that assign each viewer to one of two arms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank import sql
from feedrank.functions.time import utc_date
from feedrank.plans.log import load_log
from feedrank.schema import LABEL, TIME, USER

SIGNIFICANT_Z = 1.96


def hashed_arm(user: str = USER) -> Column:
    """Arm of a viewer where no assignment is stored: b for half of all MD5 digests of the id, else a."""
    return F.when(F.substring(F.md5(user), 1, 1) >= "8", "b").otherwise("a")


def readout(log: DataFrame, arm: Column) -> DataFrame:
    """Per UTC day, click-through rate of both arms over all rows so far, and whether they differ.

    Viewers, not views, are the randomised unit: an arm's variance is that of its viewers' clicks
    around the clicks that the arm's rate predicts from their views.  It needs sums of squares over
    viewers only.  Each day adds what a viewer's squares grew by, so no day recounts earlier ones.
    """
    daily = log.groupBy(arm.alias("arm"), USER, utc_date(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count_if(LABEL).alias("clicks"))
    so_far = Window.partitionBy("arm", USER).orderBy("day")  # one row per viewer and day
    v, c = F.sum("views").over(so_far), F.sum("clicks").over(so_far)
    grown = daily.select("*", v.alias("v"), c.alias("c"), (v - F.col("views")).alias("v0"), (c - F.col("clicks")).alias("c0")).select(
        "arm", "day", "views", "clicks", (F.col("v0") == 0).cast("long").alias("users"),
        *[(F.col(x) * F.col(y) - F.col(f"{x}0") * F.col(f"{y}0")).alias(x + y) for x, y in ("vv", "vc", "cc")])
    names = ["users", "views", "clicks", "vv", "vc", "cc"]
    per_day = grown.groupBy("day").agg(*[F.sum(F.when(F.col("arm") == a, F.col(n)).otherwise(0)).alias(f"{n}_{a}") for a in "ab" for n in names])
    days = Window.orderBy("day")  # one row per day
    totals = per_day.select("day", *[F.sum(f"{n}_{a}").over(days).alias(f"{n}_{a}") for a in "ab" for n in names])
    for a in "ab":
        n, views, rate = F.col(f"users_{a}"), F.col(f"views_{a}"), F.col(f"ctr_{a}")
        squares = F.col(f"cc_{a}") - 2 * rate * F.col(f"vc_{a}") + rate * rate * F.col(f"vv_{a}")
        totals = totals.withColumn(f"ctr_{a}", F.try_divide(F.col(f"clicks_{a}"), views)).withColumn(
            f"variance_{a}", F.when(n > 1, n / (n - 1) * F.greatest(squares, F.lit(0.0)) / views / views))
    totals = totals.withColumn("diff", F.col("ctr_b") - F.col("ctr_a")).withColumn("std_error", F.sqrt(F.col("variance_a") + F.col("variance_b")))
    totals = totals.withColumn("z", F.try_divide("diff", "std_error"))
    return totals.select("day", *[f"{n}_{a}" for a in "ab" for n in ("users", "views", "clicks", "ctr")],
                         "diff", "std_error", "z", (F.abs("z") >= SIGNIFICANT_Z).alias("significant"))


def ab_test_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readout of a feed A/B test whose arms follow from the viewer's id."""
    return readout(load_log(spark, tables_dir), hashed_arm())


# DuckDB SQL stating what the job above returns, used by the tests.
READOUT_SQL = f"""WITH {sql.LOG_CTE},
rows AS (SELECT {sql.utc_date("tracker_created_at")} AS day, user_id, has_been_opened,
           CASE WHEN substr(md5(user_id), 1, 1) >= '8' THEN 'b' ELSE 'a' END AS arm FROM log),
viewers AS (SELECT d.day, arm, user_id, count(*) AS v, count(*) FILTER (WHERE has_been_opened) AS c
            FROM (SELECT DISTINCT day FROM rows) d JOIN rows r ON r.day <= d.day GROUP BY ALL),
rates AS (SELECT *, sum(c) OVER w / sum(v) OVER w AS rate FROM viewers WINDOW w AS (PARTITION BY day, arm)),
arms AS (SELECT day, arm, count(*) AS users, sum(v) AS views, sum(c) AS clicks, any_value(rate) AS ctr,
           CASE WHEN count(*) > 1 THEN count(*) / (count(*) - 1) * sum((c - rate * v) ** 2) / sum(v) ** 2 END AS variance
         FROM rates GROUP BY ALL),
both_arms AS (
  SELECT day, coalesce(a.users, 0) AS users_a, coalesce(a.views, 0) AS views_a, coalesce(a.clicks, 0) AS clicks_a, a.ctr AS ctr_a,
    coalesce(b.users, 0) AS users_b, coalesce(b.views, 0) AS views_b, coalesce(b.clicks, 0) AS clicks_b, b.ctr AS ctr_b,
    b.ctr - a.ctr AS diff, sqrt(a.variance + b.variance) AS std_error
  FROM (SELECT * FROM arms WHERE arm = 'a') a FULL JOIN (SELECT * FROM arms WHERE arm = 'b') b USING (day))
SELECT *, diff / nullif(std_error, 0) AS z, abs(diff / nullif(std_error, 0)) >= {SIGNIFICANT_Z} AS significant FROM both_arms"""
