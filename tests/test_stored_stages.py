"""The stored feature tables and splits: every table, its rows and its columns."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from feedrank.plans.datasets import drop_low_signal_users, kept_open_rate, make_dataset, split_summary
from feedrank.plans.features import base_features, build_features, extra_features, wide_features
from feedrank.plans.log import load_log
from feedrank.plans.popularity import post_popularity_table, user_post_popularity_table
from feedrank.schema import FEATURE_COLUMNS, KEY, LABEL, POST, TIME, USER, WINDOWS, popularity_columns


def assert_same_rows(found, expected):
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_feature_tables_and_the_wide_one(spark, sf01, tmp_path):
    log = load_log(spark, sf01, stored=True)
    returned = build_features(spark, sf01, str(tmp_path))
    (root,) = (str(entry) for entry in (tmp_path / "features").iterdir())
    post, pair = post_popularity_table(log), user_post_popularity_table(log)
    expected = {"base_features": base_features(log), "extra_features": extra_features(log)}
    for name, days in WINDOWS.items():
        expected[f"post_popularity_{name}"] = post.select(POST, TIME, *popularity_columns("post", {name: days}))
        expected[f"user_post_popularity_{name}"] = pair.select(*KEY, *popularity_columns("user_post", {name: days}))
    assert len(expected) == 8 and expected.keys() <= set(os.listdir(root))
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in expected}
    for name, table in expected.items():
        assert_same_rows(stored[name], table)

    # The wide table joins them: one row per impression, the same as made straight from the log.
    assert returned.columns == [*KEY, *FEATURE_COLUMNS]
    assert returned.count() == log.count() == returned.select(*KEY).distinct().count()
    assert_same_rows(returned, wide_features(log))
    joined = stored["base_features"].join(stored["extra_features"], KEY)
    for name in WINDOWS:
        joined = joined.join(stored[f"post_popularity_{name}"], [POST, TIME]).join(stored[f"user_post_popularity_{name}"], KEY)
    assert_same_rows(returned, joined.select(*KEY, *FEATURE_COLUMNS))


def test_split_summary_counts_rows_and_users(spark, sf01, tmp_path):
    stored = make_dataset(spark, sf01, str(tmp_path))
    users = defaultdict(list)
    for r in stored.select("split", USER).collect():
        users[r["split"]].append(r[USER])
    found = {r["split"]: (r["rows"], r["users"]) for r in split_summary(stored).collect()}
    assert found == {split: (len(ids), len(set(ids))) for split, ids in users.items()} and len(found) == 3
    assert split_summary(stored.where(F.lit(False))).count() == 0


def test_splits_of_an_empty_log_are_empty(spark, sf01, tmp_path):
    spark.read.parquet(f"{sf01}/feed_impressions.parquet").limit(0).write.parquet(f"{tmp_path}/in/feed_impressions.parquet")
    stored = make_dataset(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert stored.columns == ["split", *KEY, LABEL] and stored.count() == 0


def test_open_rate_of_the_kept_rows(spark):
    rows = [("a", False)] * 4 + [("b", False)] * 5 + [("c", True), ("c", None), (None, False)]
    split = spark.createDataFrame(rows, f"{USER} string, {LABEL} boolean")
    kept = [r[LABEL] for r in drop_low_signal_users(split).collect() if r[LABEL] is not None]
    assert kept_open_rate(split) == sum(kept) / len(kept) == 1 / 7
    assert kept_open_rate(split.limit(0)) is None
