"""States of posts at a request, and stored stages, on small made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from feedrank.operators.ranking import average_rank
from feedrank.plans.ranking import by_request, post_states, with_posts
from feedrank.session import stored_copy

DAY = datetime(2023, 1, 29, tzinfo=timezone.utc)


def test_requests_meet_each_post_in_its_latest_state(spark):
    rng = random.Random(3)
    posts = [(date(2023, 1, 28), p) for p in ("busy", "calm", "later", "unseen")]
    history = [("busy", f"u{k % 9}", DAY + timedelta(minutes=rng.randrange(-900, 1500)), k) for k in range(300)]
    history += [("calm", "u1", DAY - timedelta(hours=3), 1000), ("calm", "u2", DAY - timedelta(hours=3), 1001), ("calm", "u1", DAY + timedelta(hours=20), 1002)]
    history += [("later", "u1", DAY + timedelta(days=2), 1003), ("other", "u1", DAY, 1004), (None, "u1", DAY, 1005)]
    asked = [(f"r{k}", DAY + timedelta(minutes=rng.randrange(0, 1440)), date(2023, 1, 28)) for k in range(60)] + [("exact", history[0][2], date(2023, 1, 28))]
    log = spark.createDataFrame(history, "trackable_id string, user_id string, tracker_created_at timestamp, n int")
    requests = spark.createDataFrame(asked, "user_id string, tracker_created_at timestamp, _cand_date date")
    states = post_states(spark.createDataFrame(posts, "creation_date date, trackable_id string"), log, ["n"], ["user_id", "n"])
    found = with_posts(requests, states).select("user_id", "trackable_id", F.col("_v")["n"]).collect()

    def latest(post, at):
        seen = [(t, user, n) for p, user, t, n in history if p == post and t <= at]
        return max(seen)[2] if seen else None

    assert sorted(map(tuple, found), key=str) == sorted(((user, p, latest(p, at)) for user, at, _ in asked for _, p in posts), key=str)


def test_candidates_are_ranked_where_they_are_made(spark):
    posts = spark.createDataFrame([(date(2023, 1, 28), f"p{k}") for k in range(5)], "creation_date date, trackable_id string")
    log = spark.createDataFrame([(f"p{k}", "u", DAY, k) for k in range(5)], "trackable_id string, user_id string, tracker_created_at timestamp, n int")
    requests = spark.createDataFrame([(f"r{k}", DAY + timedelta(hours=k), date(2023, 1, 28)) for k in range(9)], "user_id string, tracker_created_at timestamp, _cand_date date")
    made = with_posts(requests, post_states(posts, log, ["n"], [])).withColumn("score", F.col("_v")["n"])
    ranked = average_rank(made, by_request(made), "score")
    assert sorted((r["user_id"], r["rank"]) for r in ranked.collect()) == [(f"r{k}", rank) for k in range(9) for rank in (1.0, 2.0, 3.0, 4.0, 5.0)]
    assert spark_plan(made).count("Exchange") == spark_plan(ranked).count("Exchange")


def spark_plan(df) -> str:
    """The plan before anything has run."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def test_a_stored_copy_is_read_by_column(spark):
    rows = spark.range(50).select("id", F.when(F.col("id") > 9, F.array(F.col("id") / 4)).alias("parts"), F.timestamp_seconds("id").alias("at"))
    stored = stored_copy(rows)
    assert sorted(stored.collect()) == sorted(rows.collect()) and stored.dtypes == rows.dtypes
    assert "ReadSchema: struct<id:bigint>" in stored.select("id")._jdf.queryExecution().executedPlan().toString()
    assert stored_copy(rows.limit(0)).count() == 0
