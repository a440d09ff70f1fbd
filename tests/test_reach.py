"""Reach over spans of days against exact counts, and the replacement of one day's summary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedrank.plans import reach
from feedrank.plans.log import load_log


def near(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 1)


def test_every_span_is_close_to_exact_counts(spark, sf01):
    log = load_log(spark, sf01).select("user_id", "trackable_id", "has_been_opened", "tracker_created_at").toPandas()
    log["day"] = log.tracker_created_at.dt.date
    found = reach.reach_by_period(spark, sf01).collect()
    assert len(found) == 528
    for row in found:
        inside = log[(log.day >= row.first_day) & (log.day <= row.last_day)]
        assert (row.views, row.clicks) == (len(inside), inside.has_been_opened.sum())
        assert row.ctr == (pytest.approx(row.clicks / row.views) if row.views else None)
        assert near(row.users, inside.user_id.nunique()) and near(row.posts, inside.trackable_id.nunique())


def test_a_rerun_replaces_only_its_days(spark, tmp_path):
    def log(*rows):
        return spark.createDataFrame(rows, "user_id string, trackable_id string, at string, has_been_opened boolean").withColumn("tracker_created_at", F.to_timestamp("at"))

    def answers():
        rows = reach.reach(spark, path, reach.all_spans(spark, "2023-01-01", "2023-01-03")).collect()
        return {(r.first_day.day, r.last_day.day): (r.views, r.clicks, r.users, r.posts) for r in rows}

    path = f"{tmp_path}/reach"
    assert set(answers().values()) == {(0, 0, 0, 0)}
    reach.store_days(log(("a", "p", "2023-01-01 10:00:00", True), ("a", "q", "2023-01-02 23:59:59", False), ("b", "q", "2023-01-02 08:00:00", False)), path)
    before = answers()
    assert before == {(1, 1): (1, 1, 1, 1), (1, 2): (3, 1, 2, 2), (1, 3): (3, 1, 2, 2), (2, 2): (2, 0, 2, 1), (2, 3): (2, 0, 2, 1), (3, 3): (0, 0, 0, 0)}
    reach.store_days(log(("z", "z", "2023-01-01 10:00:00", True), ("c", "r", "2023-01-03 00:00:00", True)), path, ["2023-01-02", "2023-01-03"])
    after = answers()
    assert after[1, 1] == before[1, 1] and after[2, 2] == (0, 0, 0, 0) and after[3, 3] == (1, 1, 1, 1) and after[1, 3] == (2, 2, 2, 2)
