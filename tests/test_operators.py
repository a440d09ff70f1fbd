"""Hand-built edge cases for the operators and column functions.

All rows here are made up for the tests: small impression logs with ties, exact window edges,
null lists and repeated keys.
"""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedrank.functions.children import age_years, eldest_is_older, same_age_children, same_age_month_children
from feedrank.functions.time import creation_date, from_yesterday
from feedrank.operators import dedup
from feedrank.operators.asof import asof_backward
from feedrank.operators.dedup import keep_first_of_repeats
from feedrank.operators.narrowing import possible_matches
from feedrank.operators.ranking import average_rank, places, precision_terms
from feedrank.operators.trailing import counts_on_arrival, crowded_keys, trailing_counts
from feedrank.plans.datasets import drop_low_signal_users, negative_rows, daily_post_pool, positives, with_creation_dates
from feedrank.plans.log import deduplicated_log
from feedrank.plans.model import ClickModel, model_value
from feedrank.plans.popularity import join_popularity, post_popularity_table, row_popularity, stacked_windows, user_post_popularity_table, with_popularity
from feedrank.plans.profiling import correlations
from feedrank.plans.ranking import seen_pairs
from feedrank.schema import DAY_MICROS, KEY, LOG_SCHEMA
from feedrank.session import stored_copy


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def log_rows(spark, rows):
    """A log DataFrame from (seq, post, user, time, opened, extra-dict) tuples; other columns null."""
    names = LOG_SCHEMA.fieldNames()
    full = []
    for seq, post, user, t, opened, extra in rows:
        values = dict.fromkeys(names)
        values.update(ingest_seq=seq, trackable_id=post, user_id=user, tracker_created_at=ts(t), has_been_opened=opened)
        values.update(extra)
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, LOG_SCHEMA)


WINDOW_ROWS = [
    (0, "p", "u1", "2023-01-01 00:00:00", True, {}),
    (1, "p", "u2", "2023-01-01 12:00:00", False, {}),
    (2, "p", "u3", "2023-01-01 12:00:00", True, {}),
    (3, "p", "u1", "2023-01-02 00:00:00", False, {}),
    (4, "p", "u1", "2023-01-02 00:00:00.000001", False, {}),
    (5, "p", "u2", "2023-01-09 00:00:00", True, {}),
    (6, "p", "u1", "2023-01-30 00:00:00", False, {}),
]
# (time, post 1d, 7d, 28d as views/clicks, user-post 1d) for the rows above.
WINDOW_EXPECTED = {
    "2023-01-01 00:00:00": ((0, 0), (0, 0), (0, 0)),
    "2023-01-01 12:00:00": ((1, 1), (1, 1), (1, 1)),
    "2023-01-02 00:00:00": ((3, 2), (3, 2), (3, 2)),
    "2023-01-02 00:00:00.000001": ((3, 1), (4, 2), (4, 2)),
    "2023-01-09 00:00:00": ((0, 0), (2, 0), (5, 2)),
    "2023-01-30 00:00:00": ((0, 0), (0, 0), (3, 1)),
}


@pytest.mark.parametrize("bucket_hours", [1, 24, 24 * 40])
def test_post_popularity_edges(spark, bucket_hours):
    log = log_rows(spark, WINDOW_ROWS)
    from feedrank.plans.popularity import popularity

    got = {
        r["tracker_created_at"].strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip("."): r
        for r in popularity(log, ["trackable_id"], "post", bucket_micros=bucket_hours * 3_600_000_000).collect()
    }
    assert len(got) == 6  # two viewers at 12:00 share one row
    for t, expected in WINDOW_EXPECTED.items():
        row = got[t]
        for (views, clicks), w in zip(expected, ("1d", "7d", "28d")):
            assert (row[f"post_last_{w}_views_count"], row[f"post_last_{w}_clicks_count"]) == (views, clicks), (t, w)
            ratio = row[f"post_last_{w}_ratio"]
            assert ratio == (clicks / views if views else 0.0)


def test_user_post_popularity_edges(spark):
    pairs = {(r["user_id"], r["tracker_created_at"]): r for r in user_post_popularity_table(log_rows(spark, WINDOW_ROWS)).collect()}
    assert len(pairs) == 7
    by_time = {(u, t.strftime("%d %H:%M:%S.%f")): r for (u, t), r in pairs.items()}
    assert by_time[("u1", "02 00:00:00.000000")]["user_post_last_1d_views_count"] == 1
    assert by_time[("u1", "02 00:00:00.000000")]["user_post_last_1d_clicks_count"] == 1
    assert by_time[("u1", "02 00:00:00.000001")]["user_post_last_1d_views_count"] == 1
    assert by_time[("u1", "02 00:00:00.000001")]["user_post_last_1d_clicks_count"] == 0


def test_trailing_counts_match_brute_force_on_a_hot_key(spark):
    # One hot key spread over many buckets, plus a quiet key; whole-second ties included.
    rows = []
    for i in range(400):
        rows.append((i, "hot", f"u{i % 7}", f"2023-01-{1 + (i * 37) % 28:02d} {(i * 5) % 24:02d}:{(i * 11) % 60:02d}:00", i % 3 == 0, {}))
    rows.append((1000, "quiet", "u1", "2023-01-05 00:00:00", True, {}))
    log = log_rows(spark, rows)
    windows = {"1d": DAY_MICROS, "7d": 7 * DAY_MICROS}
    got = trailing_counts(log, ["trackable_id"], "tracker_created_at", "has_been_opened", windows, bucket_micros=3_600_000_000)
    events = [(r[1], ts(r[3]), r[4]) for r in rows]
    for r in got.collect():
        t = r["tracker_created_at"].replace(tzinfo=timezone.utc) if r["tracker_created_at"].tzinfo is None else r["tracker_created_at"]
        for name, width in (("1d", 1), ("7d", 7)):
            inside = [o for p, e, o in events if p == r["trackable_id"] and 0 < (t - e).total_seconds() <= width * 86400]
            assert r[f"_views_{name}"] == len(inside)
            assert r[f"_clicks_{name}"] == sum(inside)


def test_trailing_counts_of_crowded_keys_are_spread(spark):
    rows = [(i, "hot" if i % 4 else "quiet", f"u{i % 3}", f"2023-01-{1 + (i * 37) % 28:02d} {(i * 5) % 24:02d}:{(i * 11) % 60:02d}:00", i % 3 == 0, {}) for i in range(400)]
    log = log_rows(spark, rows)
    windows = {"1d": DAY_MICROS, "7d": 7 * DAY_MICROS}
    for keys in (["trackable_id"], ["trackable_id", "user_id"]):
        count = lambda most: trailing_counts(log, keys, "tracker_created_at", "has_been_opened", windows, most=most)
        assert sorted(count(90).collect()) == sorted(count(1000).collect())
    found = crowded_keys(log, ["trackable_id", "user_id"], 90)
    assert {tuple(r) for r in found.collect()} == {("hot", "u0"), ("hot", "u1"), ("hot", "u2")}
    assert crowded_keys(log, ["trackable_id", "user_id"], 200) is None


def test_trailing_counts_shuffle_each_event_once(spark):
    log = log_rows(spark, WINDOW_ROWS)
    plan = user_post_popularity_table(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_popularity_is_never_broadcast_by_the_size_of_the_logs_files(spark, tmp_path):
    log_rows(spark, WINDOW_ROWS).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))  # a tiny file
    plan = with_popularity(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_popularity_ignores_later_labels(spark):
    base = log_rows(spark, WINDOW_ROWS)
    flipped = base.withColumn(
        "has_been_opened",
        F.when(F.col("tracker_created_at") >= F.lit(ts("2023-01-02 00:00:00")), ~F.col("has_been_opened")).otherwise(F.col("has_been_opened")),
    )
    a = {r["tracker_created_at"]: r for r in post_popularity_table(base).collect()}
    b = {r["tracker_created_at"]: r for r in post_popularity_table(flipped).collect()}
    key = [t for t in a if t.strftime("%Y-%m-%d %H:%M:%S.%f") == "2023-01-02 00:00:00.000000"][0]
    assert a[key] == b[key]


def test_creation_dates(spark):
    rows = [
        ("2023-01-28 00:05:00", 5, "2023-01-28", False),
        ("2023-01-28 00:05:00", 6, "2023-01-27", True),
        ("2023-01-28 23:59:00", 2879, "2023-01-27", True),
        ("2023-01-28 23:59:00", 2880, "2023-01-26", False),
        ("2023-01-28 12:00:00", None, None, False),
    ]
    df = spark.createDataFrame([(ts(t), a) for t, a, _, _ in rows], "t timestamp, age bigint")
    got = df.select("t", creation_date("t", "age").alias("d")).withColumn("y", from_yesterday("t", F.col("d")))
    got = got.select(F.col("d").cast("string"), "y").collect()
    assert [(r[0], r[1]) for r in got] == [(d, y) for _, _, d, y in rows]


def test_children_flags(spark):
    cases = [
        ([], [], [], False, False, False),
        ([], [3.0], [0.0], False, False, True),
        ([13.0], [23.0], [1.0], True, False, False),
        ([11.0], [12.0], [1.0], False, False, True),
        ([5.0, 30.0], [5.0, 40.0], [0.0, 3.0], True, True, True),
        ([30.0], [], [], False, False, False),
        (None, [3.0], [0.0], False, False, True),
        ([None, 13.0], [None], [None, 1.0], True, False, False),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "u array<double>, am array<double>, ay array<double>")
    got = df.select(
        same_age_children("ay", "u"), same_age_month_children("am", "u"), eldest_is_older("ay", "u")
    ).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in cases]
    years = spark.createDataFrame([([13.0, None, 25.0],), ([],), (None,)], "m array<double>").select(age_years("m")).collect()
    assert [r[0] for r in years] == [[1.0, None, 2.0], [], None]


def test_asof_backward(spark):
    right = spark.createDataFrame([("a", 10, 1), ("a", 20, None), ("a", 30, 3)], "k string, rt int, v int").withColumn(
        "rt", F.timestamp_seconds("rt")
    )
    left = spark.createDataFrame([("a", 5), ("a", 10), ("a", 15), ("a", 25), ("a", 999), ("b", 15)], "k string, t int").withColumn(
        "t", F.timestamp_seconds("t")
    )
    for bucket in (1_000_000, 10_000_000, 3_600_000_000):
        got = asof_backward(left, right, ["k"], "t", "rt", ["v"], bucket_micros=bucket).collect()
        values = sorted((r["k"], int(r["t"].timestamp()) if r["t"].tzinfo else int(r["t"].replace(tzinfo=timezone.utc).timestamp()), r["v"]) for r in got)
        assert values == [("a", 5, None), ("a", 10, 1), ("a", 15, 1), ("a", 25, None), ("a", 999, 3), ("b", 15, None)]


def test_asof_tiebreak_picks_greatest(spark):
    right = spark.createDataFrame([("a", 10, "x", 1), ("a", 10, "z", 2), ("a", 10, "y", 3)], "k string, rt int, tb string, v int")
    right = right.withColumn("rt", F.timestamp_seconds("rt"))
    left = spark.createDataFrame([("a", 12)], "k string, t int").withColumn("t", F.timestamp_seconds("t"))
    assert asof_backward(left, right, ["k"], "t", "rt", ["v"], ["tb"]).collect()[0]["v"] == 2


def test_average_rank_and_precision(spark):
    df = spark.createDataFrame(
        [("r", "p1", 0.9, False), ("r", "p2", 0.9, True), ("r", "p3", 0.5, True), ("r", "p4", 0.1, False)],
        "req string, post string, score double, opened boolean",
    )
    ranked = average_rank(df, ["req"], "score")
    ranks = {r["post"]: r["rank"] for r in ranked.collect()}
    assert ranks == {"p1": 1.5, "p2": 1.5, "p3": 3.0, "p4": 4.0}
    opened = [ranks[p] for p in ("p2", "p3")]
    assert sum(opened) / 2 == 2.25
    terms = precision_terms(ranked, ["req"], [F.col("score").desc(), F.col("post").asc()], "opened", [2, 10])
    sums = terms.agg(F.sum("_ap_term_10"), F.sum("_ap_term_2")).first()
    assert math.isclose(sums[0], (1 / 2 + 2 / 3) / 2)
    assert math.isclose(sums[1], 0.25)


def test_places_are_those_of_a_sort(spark):
    rng = random.Random(5)
    rows = [(req, f"p{k:02d}", float(rng.randrange(6)), float(rng.randrange(40)), rng.random() < 0.2 or k == 0) for req in range(5) for k in range(30)]
    df = spark.createDataFrame(rows, "req int, post string, a double, b double, opened boolean")
    marks = df.where("opened").groupBy("req").agg(F.collect_list(F.struct("post", "a", "b")).alias("marks"))
    counted = places(df.join(marks, "req"), ["req"], "marks", "post", ["a", "b"])
    found = {(r["scorer"], r["req"], r["post"]): (r["candidates"], r["rank"], r["position"]) for r in counted.collect()}
    expected = {}
    for score in ("a", "b"):
        ranked = precision_terms(average_rank(df, ["req"], score), ["req"], [F.col(score).desc(), F.col("post").asc()], "opened", [10])
        expected |= {(score, r["req"], r["post"]): (30, r["rank"], r["_pos"]) for r in ranked.where("opened").collect()}
        terms = precision_terms(counted.where(F.col("scorer") == score).withColumn("opened", F.lit(True)), ["req"], [F.col("position")], "opened", [10], "position")
        sums = [{r["req"]: round(r["ap"], 12) for r in t.groupBy("req").agg(F.sum("_ap_term_10").alias("ap")).collect()} for t in (terms, ranked)]
        assert sums[0] == sums[1]
    assert found == expected
    # Candidates are far more than the marked ones: none of them may be sorted.
    assert "Sort [" not in places(marks.select("req", "marks", F.lit("p").alias("post"), F.lit(1.0).alias("a")), ["req"], "marks", "post", ["a"])._jdf.queryExecution().executedPlan().toString()


def test_dedup_keeps_first_line(spark):
    rows = [(7, "p", "u", "2023-01-05 10:00:00", False, {}), (9, "p", "u", "2023-01-05 10:00:00", True, {}), (8, "q", "u", "2023-01-05 10:00:00", True, {})]
    got = sorted((r["ingest_seq"], r["has_been_opened"]) for r in deduplicated_log(log_rows(spark, rows).repartition(3)).collect())
    assert got == [(7, False), (8, True)]


def test_pruning(spark):
    rows = [(i, f"p{i}", "a", f"2023-01-05 10:00:0{i}", False, {}) for i in range(4)]
    rows += [(10 + i, f"p{i}", "b", f"2023-01-05 10:00:0{i}", False, {}) for i in range(5)]
    rows += [(20, "p0", "c", "2023-01-05 11:00:00", True, {})]
    kept = drop_low_signal_users(log_rows(spark, rows))
    assert kept.count() == 6
    assert {r["user_id"] for r in kept.collect()} == {"b", "c"}


def test_negative_candidates(spark):
    rows = [
        (0, "p1", "u1", "2023-01-28 10:00:00", True, {"post_age_in_minutes": 1440}),
        (1, "p2", "u2", "2023-01-28 11:00:00", False, {"post_age_in_minutes": 1440}),
        (2, "p3", "u2", "2023-01-28 12:00:00", False, {"post_age_in_minutes": 2880}),
    ]
    pool = with_creation_dates(log_rows(spark, rows))
    got = negative_rows(positives(pool), daily_post_pool(pool)).collect()
    assert sorted((r["trackable_id"], r["user_id"], r["has_been_opened"]) for r in got) == [("p1", "u1", False), ("p2", "u1", False)]


def test_model_values_and_zero_model(spark):
    df = spark.createDataFrame([(True, None, float("nan"))], "b boolean, n bigint, d double")
    assert tuple(df.select(model_value("b"), model_value("n"), model_value("d")).first()) == (1.0, 0.0, 0.0)
    model = ClickModel(("b", "n"), (0.5, 1.0), (0.5, 0.0), (0.0, 0.0), 0.0)
    assert df.select(model.score()).first()[0] == 0.5


def test_correlations(spark):
    rows = [
        (0, "p", "u", "2023-01-05 10:00:00", False, {"user_posts_count": 1, "user_likes_count": 2, "user_age": 7}),
        (1, "p", "u", "2023-01-05 10:00:01", False, {"user_posts_count": 2, "user_likes_count": 4, "user_age": 7}),
        (2, "p", "u", "2023-01-05 10:00:02", False, {"user_posts_count": 3, "user_likes_count": 6, "user_age": 7}),
        (3, "p", "u", "2023-01-05 10:00:03", False, {"user_posts_count": None, "user_likes_count": 100, "user_age": 7}),
    ]
    got = {(r["col_a"], r["col_b"]): r["r"] for r in correlations(log_rows(spark, rows)).collect()}
    assert len(got) == 28 * 27 // 2
    assert math.isclose(got[("user_likes_count", "user_posts_count")], 1.0)
    assert got[("user_age", "user_posts_count")] is None


def test_fanout_join_gives_every_pair_once(spark):
    from feedrank.operators.fanout import fanout_join

    # Made-up requests and a per-date post pool.
    big = spark.createDataFrame([(f"u{i}", i % 3) for i in range(50)], "user string, d int")
    small = spark.createDataFrame([(d, f"p{d}{j}") for d in range(3) for j in range(4)], "day int, post string")
    expected = sorted((f"u{i}", i % 3, i % 3, f"p{i % 3}{j}") for i in range(50) for j in range(4))
    for salts in (1, 5, None):
        assert sorted(map(tuple, fanout_join(big, small, [("d", "day")], salts).collect())) == expected


def test_select_feature_groups(spark):
    from feedrank.plans.features import select_feature_groups
    from feedrank.schema import FEATURE_COLUMNS, KEY

    wide = spark.createDataFrame([tuple([None] * (3 + len(FEATURE_COLUMNS)))], ", ".join(f"{c} string" for c in KEY + FEATURE_COLUMNS))
    picked = select_feature_groups(wide, ["post_popularity"])
    assert picked.columns[:3] == KEY and len(picked.columns) == 3 + 9


def test_versioned_tables_keep_old_versions_and_read_newest(spark, tmp_path):
    from feedrank.session import new_run_id
    from feedrank.sources.sinks import append_version, read_latest

    path = str(tmp_path / "versioned")
    first, second = new_run_id(), new_run_id()
    assert first < second
    append_version(spark.createDataFrame([("a", 1), ("b", 1)], "part string, v int"), path, ["part"], first)
    append_version(spark.createDataFrame([("a", 2)], "part string, v int"), path, ["part"], second)
    assert sorted(map(tuple, read_latest(spark, path, ["part"]).select("part", "v").collect())) == [("a", 2), ("b", 1)]
    assert spark.read.parquet(path).count() == 3
    append_version(spark.createDataFrame([], "part string, v int"), path, ["part"], new_run_id(), spark.createDataFrame([("a",)], "part string"))
    assert [tuple(r) for r in read_latest(spark, path, ["part"]).select("part", "v").collect()] == [("b", 1)]


@pytest.mark.parametrize("with_history", [True, False])
def test_counts_on_arrival_equal_brute_force(spark, with_history):
    # Made-up events: one popular post, arrivals in another order than event times, ties in both.
    rng = random.Random(4)
    rows = [
        (k, rng.choice(["hot", "hot", "hot", "b", "c"]), rng.randrange(40), rng.randrange(60), rng.random() < 0.5, k < 60)
        for k in range(260)
    ] + [(900, "alone", 1, 1, True, False)]
    schema = "line long, post string, arrived int, minute int, opened boolean, old boolean"
    events = spark.createDataFrame(rows, schema).withColumn("at", F.timestamp_seconds(F.col("minute") * 60)).repartition(5)
    history = events.where("old") if with_history else None
    found = counts_on_arrival(
        events.where("not old"), history, "post", "at", "opened", ["arrived", "line"], {"short": 600_000_000, "long": 3_000_000_000}
    ).collect()
    assert len(found) == sum(not r[5] for r in rows)
    for row in found:
        known = [
            r for r in rows
            if r[1] == row["post"] and ((r[5] and with_history) or (not r[5] and (r[2], r[0]) < (row["arrived"], row["line"])))
        ]
        for name, width in (("short", 10), ("long", 50)):
            inside = [r for r in known if row["minute"] - width <= r[3] < row["minute"]]
            assert row[f"_views_{name}"] == len(inside)
            assert row[f"_clicks_{name}"] == sum(r[4] for r in inside)


def test_only_rows_that_may_repeat_are_shuffled_whole(spark, tmp_path):
    rows = [(k % 90, k, "x" * 50) for k in range(100)] + [(5, 105, "same"), (5, 105, "same")]
    spark.createDataFrame(rows, "k int, seq int, wide string").write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    for most in (1000, 3):  # 11 keys repeat: compared alone, or with all others
        got = keep_first_of_repeats(table, ["k"], ["seq"], most)
        assert sorted((r["k"], r["seq"]) for r in got.collect()) == [(k, k) for k in range(90)]
        assert ("Exchange" in got._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")) == (most == 3)


def test_hashes_are_counted_after_the_shuffle_only(spark, monkeypatch):
    # Nearly all hashes differ: a count in the tasks that read the rows would hold one entry per row.
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored_copy(df)

    monkeypatch.setattr(dedup, "stored_copy", noted)
    table = spark.createDataFrame([(k % 90, k) for k in range(100)], "k int, seq int")
    assert keep_first_of_repeats(table, ["k"], ["seq"]).count() == 90
    tree = plans[0].splitlines()
    shuffle = next(i for i, line in enumerate(tree) if "Exchange" in line)
    assert not any("Aggregate" in line for line in tree[shuffle:])


def test_counting_keeps_its_number_of_tasks(spark):
    # Each event becomes four rows after the shuffle, which its size doesn't show.
    plan = post_popularity_table(log_rows(spark, WINDOW_ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_wide_rows_are_shuffled_once_for_popularity(spark, capsys):
    log = log_rows(spark, WINDOW_ROWS).withColumn("wide", F.rand())
    join_popularity(log, post_popularity_table(log), user_post_popularity_table(log)).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\bwide#", capsys.readouterr().out)) == 1


def test_popularity_of_rows_equals_the_tables_with_one_shuffle(spark):
    rows = [(i, "hot" if i % 4 else "quiet", f"u{i % 3}", f"2023-01-{1 + (i * 37) % 28:02d} {(i * 5) % 24:02d}:00:00", i % 3 == 0, {}) for i in range(400)]
    log = log_rows(spark, {r[1:4]: r for r in rows}.values())  # one row per key, many at the same instant
    tables = join_popularity(log.select("ingest_seq", *KEY), post_popularity_table(log), user_post_popularity_table(log)).drop(*KEY)
    expected = sorted(tables.collect())
    for most in (1000, 90):  # "hot" is counted with the others, or spread
        assert sorted(row_popularity(log, most=most).select(*tables.columns).collect()) == expected
        late = row_popularity(log, F.col("ingest_seq") > 200, most).select(*tables.columns)
        assert sorted(late.collect()) == [r for r in expected if r[0] > 200]
    plan = row_popularity(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_stacked_windows_count_popularity_once(spark):
    plan = stacked_windows(post_popularity_table(log_rows(spark, WINDOW_ROWS)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "Union" not in plan


@pytest.mark.parametrize("most", [10, 1])
def test_possible_matches_keep_every_match_and_shuffle_nothing_for_few_keys(spark, most):
    rows = spark.createDataFrame([(k % 5, str(k)) for k in range(20)] + [(None, "x")], "k int, wide string")
    wanted = spark.createDataFrame([(1,), (3,), (3,), (9,)], "k int")
    found = possible_matches(rows, wanted, ["k"], most)
    assert sorted(r["wide"] for r in found.collect()) == sorted(str(k) for k in range(20) if k % 5 in (1, 3))
    if most == 10:
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_viewed_pairs_leave_out_other_posts_before_the_shuffle(spark):
    log = log_rows(spark, WINDOW_ROWS)
    requests = log.where("ingest_seq = 3").select("user_id", "tracker_created_at", F.to_date(F.lit("2023-01-01")).alias("_cand_date"))
    posts = spark.createDataFrame([("p",)], "trackable_id string").select(F.to_date(F.lit("2023-01-01")).alias("creation_date"), "trackable_id")
    assert [r["user_id"] for r in seen_pairs(requests, posts, log).collect()] == ["u1"]
    other = posts.withColumn("trackable_id", F.lit("q"))
    assert seen_pairs(requests, other, log).isEmpty()
