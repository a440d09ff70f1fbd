"""Jobs without DuckDB SQL, checked against brute-force versions, round trips or laws."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

from pyspark.sql import functions as F

from feedrank.plans import log, popularity, profiling, ranking
from feedrank.schema import KEY
from feedrank.sources.tables import read_impressions

TIME_FORMS = [
    r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$",
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$",
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$",
]


def python_reason(line: str) -> str:
    try:
        value = json.loads(line)
    except (ValueError, TypeError):
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    if not all(isinstance(value.get(k), str) and value.get(k) for k in ("trackable_id", "user_id")):
        return "missing_id"
    t = value.get("tracker_created_at")
    ok = isinstance(t, str) and any(re.match(p, t) for p in TIME_FORMS)
    if ok:
        try:
            datetime.fromisoformat(t.replace("Z", "+00:00"))
        except ValueError:
            ok = False
    if not ok:
        return "bad_time"
    if not isinstance(value.get("has_been_opened"), bool):
        return "bad_label"
    return "valid"


def test_a_day_without_rows_gives_an_empty_table(spark, sf001, tmp_path):
    assert popularity.incremental_daily_popularity(spark, sf001, "2031-01-01", str(tmp_path / "none")).count() == 0


def test_incremental_day_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    first = popularity.incremental_daily_popularity(spark, sf001, "2023-01-31", out)
    n = first.count()
    again = popularity.incremental_daily_popularity(spark, sf001, "2023-01-31", out)
    assert again.count() == n


def test_log_by_day_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "byday")
    report = log.write_log_by_day(spark, sf001, out)
    runs = sorted((tmp_path / "byday" / "log_by_day").glob("run=*"))
    assert len(runs) == 1
    stored = spark.read.parquet(str(runs[0])).drop("event_date")
    dedup = log.dedup_impressions(spark, sf001)
    assert stored.exceptAll(dedup).count() == 0 and dedup.exceptAll(stored).count() == 0
    assert sum(r["rows"] for r in report.collect()) == dedup.count()


def test_approximate_counts_within_bounds(spark, sf01):
    raw = read_impressions(spark, sf01).toPandas()
    dau = raw.assign(day=raw.tracker_created_at.dt.date).groupby("day").user_id.nunique()
    for r in profiling.approx_daily_active_users(spark, sf01).collect():
        assert abs(r["users"] - dau[r["day"]]) <= 0.05 * dau[r["day"]]
    viewers = raw.groupby("trackable_id").user_id.nunique()
    got = {r["trackable_id"]: r["viewers"] for r in profiling.approx_distinct_viewers_per_post(spark, sf01).collect()}
    assert set(got) == set(viewers.index)
    assert all(abs(got[p] - v) <= 0.05 * v for p, v in viewers.items())
    dedup = raw.sort_values("ingest_seq").drop_duplicates(KEY)
    counts = dedup.groupby("trackable_id").size()
    v = sorted(counts.tolist())
    n = len(v)
    for r in profiling.approx_post_view_quantiles(spark, sf01).collect():
        ranks = [i + 1 for i, x in enumerate(v) if x == r["views"]]
        assert ranks and min(ranks) <= (r["q"] + 0.01) * n and max(ranks) >= (r["q"] - 0.01) * n
    total = len(dedup)
    heavy = {r["trackable_id"]: r["views"] for r in profiling.approx_top_viewed_posts(spark, sf01).collect()}
    assert all(p in heavy for p, c in counts.items() if c >= 0.01 * total)
    assert all(counts[p] >= 0.0025 * total and abs(c - counts[p]) <= 0.001 * total for p, c in heavy.items())


def test_sort_positions_are_a_permutation(spark, sf001):
    rows = log.sort_impressions(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["tracker_created_at"], r["ingest_seq"]) for r in rows]
    assert keys == sorted(keys)


def test_baseline_comparison_agrees_with_model_summary(spark, sf001):
    rows = {r["scorer"]: r for r in ranking.baseline_comparison(spark, sf001).collect()}
    summary = ranking.evaluate_predictions(spark, sf001).first()
    model_row = rows["click_model"]
    assert model_row["requests"] == summary["requests"]
    assert math.isclose(model_row["mean_rank"], summary["mean_rank"])
    assert math.isclose(model_row["map_at_10"], summary["map_at_10"])


def test_feature_staleness_matches_lookups(spark, sf001):
    rows = {r["lookup"]: r for r in ranking.feature_staleness_report(spark, sf001).collect()}
    cands = ranking.request_candidates(log.load_log(spark, sf001))
    n = cands.count()
    assert set(rows) == {"user", "post", "user_post"}
    assert all(r["candidates"] == n and r["matched"] <= n for r in rows.values())
    # Brute force for the viewer: the latest impression before each request.
    seen = {}
    for r in log.load_log(spark, sf001).select("user_id", F.unix_micros("tracker_created_at").alias("t")).collect():
        seen.setdefault(r["user_id"], []).append(r["t"])
    ages = []
    for r in cands.select("user_id", F.unix_micros("tracker_created_at").alias("t")).collect():
        ages += [(r["t"] - max(t for t in seen[r["user_id"]] if t < r["t"])) / 3.6e9] if min(seen[r["user_id"]]) < r["t"] else []
    assert rows["user"]["matched"] == len(ages) and math.isclose(rows["user"]["mean_age_hours"], sum(ages) / len(ages))
    assert all(r["max_age_hours"] is None or r["max_age_hours"] >= 0 for r in rows.values())


def test_request_ranks_sum_to_triangle_numbers(spark, sf001):
    ranked = ranking.rank_candidates(spark, sf001)
    per_request = ranked.groupBy("user_id", "tracker_created_at").agg(F.count("*").alias("n"), F.sum("rank").alias("s")).collect()
    assert per_request and all(math.isclose(r["s"], r["n"] * (r["n"] + 1) / 2) for r in per_request)


def test_lookups_keep_every_candidate(spark, sf001):
    n = ranking.request_candidates(log.load_log(spark, sf001)).count()
    for job in (ranking.asof_user_features, ranking.asof_post_features, ranking.asof_user_post_features):
        out = job(spark, sf001)
        assert out.count() == n and out.select("trackable_id", "user_id", "tracker_created_at").distinct().count() == n


def test_popularity_does_not_depend_on_partitioning(spark, sf001):
    base = log.load_log(spark, sf001)
    a = popularity.post_popularity_table(base)
    b = popularity.post_popularity_table(base.repartition(13, "user_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_have_no_pair_products_or_python_rows(spark, sf001):
    jobs = [ranking.asof_user_features, ranking.asof_post_features, ranking.asof_user_post_features,
            ranking.daily_feed_top10, popularity.post_popularity, popularity.user_post_popularity]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, (job.__name__, node)
