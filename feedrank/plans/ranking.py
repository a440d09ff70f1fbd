"""Ranking test requests: candidates, features as of the request time, scores, ranks and metrics.

A test request is a viewer at an instant on a test day who opened a post created the day
before.  Its candidates are the distinct posts created that day and seen in the pool; the
label says whether the request opened it.  Features are looked up as of the request time:
viewer features from the viewer's latest impression, post features from the post's latest
impression, viewer-post popularity from the pair's latest impression (backward as-of joins).
Scores are ranked within the request with ties sharing the average rank.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank import sql
from feedrank.functions.time import instant, utc_date
from feedrank.operators.asof import asof_backward
from feedrank.operators.fanout import fanout_join
from feedrank.operators.narrowing import possible_matches
from feedrank.operators.ranking import average_rank, places, precision_terms, top_k
from feedrank.plans.datasets import DATES, SplitDates, daily_post_pool, pool_rows, positives
from feedrank.plans.features import affinity_flags
from feedrank.plans.log import load_log
from feedrank.plans.model import ClickModel, model_value
from feedrank.plans.popularity import post_popularity_table, user_post_popularity_table
from feedrank.schema import (
    DAY_MICROS,
    KEY,
    LABEL,
    MODEL_FEATURES,
    POST,
    POST_BASE_FEATURES,
    POST_LOOKUP_FEATURES,
    POST_POPULARITY,
    REQUEST,
    TIME,
    USER,
    USER_FEATURES,
    USER_POST_POPULARITY,
)
from feedrank.session import output_dir, stored_copy
from feedrank.sources.sinks import write_table
from feedrank.sources.tables import read_weights

LOG = logging.getLogger("feedrank")
#: Post states are kept by slots of the day, which bounds the states a request is compared with.
SLOTS_A_DAY = 96
SLOT_MICROS = DAY_MICROS // SLOTS_A_DAY
BEFORE_ALL, AFTER_ALL = -(1 << 62), 1 << 62
SCORE_DECIMALS = 9
TOP_K = 10
#: Candidates are made in tasks that each take whole requests, by these columns of the request.
DEALT = ["_cand_date", "_at_slot", "_salt"]


def day_requests(pool: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """One row per test request: the viewer, the instant, the opened posts and the day its candidates were created."""
    return (
        positives(pool)
        .where(F.col(TIME) >= instant(dates.test_start))
        .groupBy(*REQUEST)
        .agg(F.collect_set(POST).alias("_opened"))
        .withColumn("_cand_date", F.date_sub(utc_date(TIME), 1))
    )


def opened() -> Column:
    return F.array_contains("_opened", F.col(POST)).alias(LABEL)


def request_candidates(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """One row per (request, pool post created the day before), labelled by whether the request opened it."""
    pool = pool_rows(log, dates)
    joined = fanout_join(day_requests(pool, dates), daily_post_pool(pool), [("_cand_date", "creation_date")])
    return stored_copy(joined.select(POST, USER, TIME, opened()))


def requests_and_posts(log: DataFrame, dates: SplitDates = DATES) -> tuple[DataFrame, DataFrame]:
    """The two sides of the candidates: test requests, and (creation_date, post) of the days they draw from.

    There are far more candidates than requests and posts, so features are looked up for these
    and only then spread over the candidates.
    """
    pool = pool_rows(log, dates)
    requests = stored_copy(day_requests(pool, dates))
    days = requests.select(F.col("_cand_date").alias("creation_date")).distinct()
    return requests, stored_copy(daily_post_pool(pool).join(F.broadcast(days), on="creation_date", how="left_semi"))


def post_states(posts: DataFrame, history: DataFrame, payload: list[str], tiebreak: list[str]) -> DataFrame:
    """What was known of each post throughout the day after its creation.

    One row per creation_date, ``_slot`` (a quarter of an hour of the next day), post and state:
    the payload ``_v`` of the latest history row (ties: greatest tiebreak) from ``_from`` until
    before ``_until``, in microseconds.  It is null before the post's first row.
    """
    first_slot = (F.unix_date("creation_date") + 1).cast("long") * SLOTS_A_DAY
    last_slot = first_slot + (SLOTS_A_DAY - 1)
    rows = history.where(F.col(TIME).isNotNull()).join(posts.hint("shuffle_hash"), on=POST).select(
        "creation_date", POST, F.unix_micros(TIME).alias("_x"), F.struct(F.lit(0), *tiebreak).alias("_tb"), F.struct(*payload).alias("_v")
    )
    nothing = posts.select("creation_date", POST, F.lit(BEFORE_ALL).alias("_x"), F.lit(None).cast(rows.schema["_tb"].dataType).alias("_tb"), F.lit(None).cast(rows.schema["_v"].dataType).alias("_v"))
    rows = rows.unionByName(nothing).withColumn("_slot", F.floor(F.col("_x") / F.lit(SLOT_MICROS))).where(F.col("_slot") <= last_slot)
    rows = rows.withColumn("_slot", F.greatest("_slot", first_slot - 1))  # all that came before the day

    # A slot's last state goes on until the first row of the post's next slot that has any.
    slots = rows.groupBy("creation_date", POST, "_slot").agg(F.max_by("_v", F.struct("_x", "_tb")).alias("_v"), F.min("_x").alias("_first"))
    later = Window.partitionBy("creation_date", POST).orderBy("_slot")
    slots = slots.withColumn("_next", F.lead("_slot").over(later)).withColumn("_until", F.lead("_first").over(later))
    upto = F.coalesce("_next", last_slot)
    carried = slots.where(F.col("_slot") < upto).withColumn("_in", F.explode(F.sequence(F.col("_slot") + 1, upto)))
    carried = carried.select(
        "creation_date", POST, F.col("_in").alias("_slot"), F.lit(BEFORE_ALL).alias("_from"),
        F.when(F.col("_in") == F.col("_next"), F.col("_until")).otherwise(F.lit(AFTER_ALL)).alias("_until"), "_v",
    )
    within = rows.where(F.col("_slot") >= first_slot).groupBy("creation_date", POST, "_slot", "_x").agg(F.max_by("_v", "_tb").alias("_v"))
    following = F.lead("_x", 1, AFTER_ALL).over(Window.partitionBy("creation_date", POST, "_slot").orderBy("_x"))
    return carried.unionByName(within.select("creation_date", POST, "_slot", F.col("_x").alias("_from"), following.alias("_until"), "_v"))


def with_posts(requests: DataFrame, states: DataFrame) -> DataFrame:
    """Every request with every post of its day and that post's state ``_v`` at the request."""
    at = F.unix_micros(TIME)
    timed = requests.withColumn("_at_slot", F.floor(at / F.lit(SLOT_MICROS)))
    # Requests are spread over the slots of their days already; a few salts split busy ones.
    salts = 1 + int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 16
    joined = fanout_join(timed, states, [("_cand_date", "creation_date"), ("_at_slot", "_slot")], salts, keep_salt=True)
    return joined.where((F.col("_from") <= at) & (at < F.col("_until")))


def by_request(cands: DataFrame) -> list[str]:
    """Columns that group candidates by request, without a shuffle if they are still where they were made."""
    return [*[c for c in DEALT if c in cands.columns], *REQUEST]


def seen_pairs(requests: DataFrame, posts: DataFrame, log: DataFrame) -> DataFrame:
    """KEY of the candidates whose viewer has an impression of the post anywhere in the log; all others have no history."""
    seen = _rows_of(_rows_of(log.select(USER, POST), posts, [POST]), requests, [USER])
    pairs = seen.distinct().join(posts.hint("shuffle_hash"), on=POST).withColumnRenamed("creation_date", "_cand_date")
    return stored_copy(requests.select(*REQUEST, "_cand_date").join(pairs, on=[USER, "_cand_date"]).select(*KEY))


def with_pairs(requests: DataFrame, points: DataFrame, history: DataFrame, payload: list[str]) -> DataFrame:
    """Requests with ``_pairs``: by post, the payload of the viewer's latest history row with it at or before the request."""
    found = look_up(points, history, [POST, USER], payload, []).where(F.col(payload[0]).isNotNull())
    lists = found.groupBy(*REQUEST).agg(F.map_from_entries(F.collect_list(F.struct(F.col(POST), F.struct(*payload)))).alias("_pairs"))
    return requests.join(lists, on=REQUEST, how="left")


def fields(struct: Column, names: list[str]) -> list[Column]:
    return [struct[name].alias(name) for name in names]


def look_up(left_keys: DataFrame, right: DataFrame, by: list[str], payload: list[str], tiebreak: list[str]) -> DataFrame:
    """As-of lookup for distinct (by, time) points.

    The right side is first narrowed to the keys that have points (a semi-join), so only the
    history of candidate posts, requesting viewers or candidate pairs enters the lookup.
    """
    r = right.join(left_keys.select(*by).distinct(), on=by, how="left_semi")
    r = r.select(*by, F.col(TIME).alias("_rt"), *[F.col(c).alias(f"_tb_{c}") for c in tiebreak], *payload)
    return asof_backward(left_keys, r, by, TIME, "_rt", payload, [f"_tb_{c}" for c in tiebreak])


def _rows_of(log: DataFrame, cands: DataFrame, keys: list[str]) -> DataFrame:
    """Log rows whose keys appear among the candidates; popularity of a key depends only on its own rows.

    Rows of a few other keys may be among them.  They match no candidate later.
    """
    return possible_matches(log, cands, keys)


def user_lookup(cands: DataFrame, log: DataFrame) -> DataFrame:
    """The 17 viewer features from the viewer's latest log row at or before each request (ties: greatest post).

    Every request is itself a logged impression of the viewer at the request time, so that
    latest row is always at the request time: the lookup is one aggregate per request over the
    viewer's rows at that instant (the general as-of join is not needed).
    """
    points = cands.select(*REQUEST).distinct()
    rows = _rows_of(log, points, REQUEST)
    latest = rows.groupBy(*REQUEST).agg(F.max_by(F.struct(*USER_FEATURES), F.col(POST)).alias("_u"))
    found = stored_copy(latest.select(*REQUEST, *[F.col(f"_u.{c}").alias(c) for c in USER_FEATURES]))
    return cands.join(found, on=REQUEST, how="left")


def post_lookup_rows(log: DataFrame, post_pop: DataFrame | None = None) -> DataFrame:
    """Per log row: the 23 post-side features (base post columns, affinity flags, post popularity)."""
    post_pop = post_pop if post_pop is not None else post_popularity_table(log)
    rows = log.select(*KEY, *POST_BASE_FEATURES, *affinity_flags())
    return rows.join(post_pop, on=[POST, TIME], how="left")


def post_lookup(cands: DataFrame, log: DataFrame) -> DataFrame:
    """The 23 post features from the post's latest feature row at or before each request (ties: greatest viewer)."""
    history = stored_copy(_rows_of(log, cands, [POST]))
    post_pop = stored_copy(post_popularity_table(history))
    points = cands.select(POST, TIME).distinct()
    found = stored_copy(look_up(points, post_lookup_rows(history, post_pop), [POST], POST_LOOKUP_FEATURES, [USER]))
    return cands.join(found, on=[POST, TIME], how="left")


def pair_lookup(cands: DataFrame, log: DataFrame) -> DataFrame:
    """The 9 viewer-post popularity features from the pair's latest row at or before each request."""
    pair_pop = stored_copy(user_post_popularity_table(_rows_of(log, cands, [POST, USER])))
    found = stored_copy(look_up(cands.select(*KEY).distinct(), pair_pop, [POST, USER], USER_POST_POPULARITY, []))
    return cands.join(found, on=KEY, how="left")


def look_up_features(cands: DataFrame, wide: DataFrame, features: list[str]) -> DataFrame:
    """Candidates with the chosen features, looked up as of the request time in a stored wide feature table."""
    for by, names, tiebreak in (([USER], USER_FEATURES, [POST]), ([POST], POST_LOOKUP_FEATURES, [USER]), ([POST, USER], USER_POST_POPULARITY, [])):
        wanted = [c for c in names if c in features]
        if wanted:
            found = stored_copy(look_up(cands.select(*by, TIME).distinct(), wide, by, wanted, tiebreak))
            cands = cands.join(found, on=[*by, TIME], how="left")
    return cands


def post_feature_states(posts: DataFrame, log: DataFrame) -> DataFrame:
    """The 23 post features of each post throughout the day after its creation."""
    history = stored_copy(_rows_of(log, posts, [POST]))
    return post_states(posts, post_lookup_rows(history), POST_LOOKUP_FEATURES, [USER])


def with_pair_popularity(requests: DataFrame, posts: DataFrame, log: DataFrame) -> DataFrame:
    """Requests with the 9 viewer-post popularity features of the posts their viewer has seen, as ``_pairs``."""
    points = seen_pairs(requests, posts, log)
    return with_pairs(requests, points, user_post_popularity_table(_rows_of(log, points, [POST, USER])), USER_POST_POPULARITY)


def candidate_features(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """Candidates with all 49 features looked up as of the request time, and the columns they are dealt out by.

    They grow with requests times posts, so they are not stored: jobs rank them where they are made.
    """
    requests, posts = requests_and_posts(log, dates)
    known = with_pair_popularity(user_lookup(requests, log), posts, log)
    found = with_posts(known, post_feature_states(posts, log))
    return found.select(*DEALT, *KEY, opened(), *found_features())


def found_features() -> list[Column]:
    """The 49 features of a request, a post's state and their pair, once these are joined."""
    of_post, of_pair = fields(F.col("_v"), POST_LOOKUP_FEATURES), fields(F.col("_pairs")[F.col(POST)], USER_POST_POPULARITY)
    return [*[F.col(c) for c in USER_FEATURES], *of_post, *of_pair]


def opened_places(log: DataFrame, scorers: Mapping[str, Column], dates: SplitDates = DATES) -> DataFrame:
    """Where each scorer puts the opened posts among all candidates of their request.

    One row per scorer, request and opened post, as ``places`` gives them.  The few opened posts are
    scored first.  All candidates are then scored and compared with them where they are made, so
    that candidates are neither sorted nor stored.
    """
    requests, posts = requests_and_posts(log, dates)
    known = stored_copy(with_pair_popularity(user_lookup(requests, log), posts, log))
    states = stored_copy(post_feature_states(posts, log))
    at, scores = F.unix_micros(TIME), [score.alias(name) for name, score in scorers.items()]
    picked = known.withColumn(POST, F.explode("_opened")).withColumn("_slot", F.floor(at / F.lit(SLOT_MICROS)))
    picked = picked.join(states.withColumnRenamed("creation_date", "_cand_date"), on=["_cand_date", "_slot", POST])
    picked = picked.where((F.col("_from") <= at) & (at < F.col("_until"))).select(*KEY, *found_features()).select(*KEY, *scores)
    marks = stored_copy(picked.groupBy(*REQUEST).agg(F.collect_list(F.struct(POST, *scorers)).alias("_marks")))
    made = with_posts(known.join(marks, on=REQUEST), states).select(*DEALT, *KEY, "_marks", *found_features())
    return places(made.select(*DEALT, *KEY, "_marks", *scores), by_request(made), "_marks", POST, list(scorers))


def placed_requests(placed: DataFrame, ks: tuple[int, ...] = (TOP_K,)) -> DataFrame:
    """Per scorer and request, the same figures as ``per_request``, from the places of the opened posts."""
    group = ["scorer", *by_request(placed)]
    terms = precision_terms(placed.withColumn(LABEL, F.lit(True)), group, [F.col("position")], LABEL, list(ks), "position")
    return terms.groupBy(*group).agg(F.max("candidates").alias("candidates"), *opened_figures(ks))


def scored_candidates(log: DataFrame, model: ClickModel, dates: SplitDates = DATES) -> DataFrame:
    """Candidates with features, the model score and the average-tie rank of the rounded score."""
    feats = candidate_features(log, dates)
    scored = feats.withColumn("score", model.score()).withColumn("_rscore", F.round("score", SCORE_DECIMALS))
    return average_rank(scored, by_request(scored), "_rscore")


def asof_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranking candidate with the viewer's 17 features from their latest impression at or before the request."""
    log = load_log(spark, tables_dir, stored=True)
    requests, posts = requests_and_posts(log)
    return fanout_join(user_lookup(requests, log), posts, [("_cand_date", "creation_date")]).select(*KEY, *USER_FEATURES)


def asof_post_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranking candidate with the post's 23 features from its latest impression at or before the request."""
    log = load_log(spark, tables_dir, stored=True)
    requests, posts = requests_and_posts(log)
    return with_posts(requests, post_feature_states(posts, log)).select(*KEY, *fields(F.col("_v"), POST_LOOKUP_FEATURES))


def asof_user_post_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranking candidate with the viewer-post popularity of their latest shared impression at or before the request."""
    log = load_log(spark, tables_dir, stored=True)
    requests, posts = requests_and_posts(log)
    found = fanout_join(with_pair_popularity(requests, posts, log), posts, [("_cand_date", "creation_date")])
    return found.select(*KEY, *fields(F.col("_pairs")[F.col(POST)], USER_POST_POPULARITY))


def load_model(spark: SparkSession, tables_dir: str) -> ClickModel:
    return ClickModel.from_table(read_weights(spark, tables_dir))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored and ranked candidates of the stored model (lazy)."""
    return scored_candidates(load_log(spark, tables_dir, stored=True), load_model(spark, tables_dir))


def make_predictions(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Score and rank every test candidate with the stored model; write KEY, features, score, rank and label."""
    path = output_dir(spark, "predictions", output_root)
    model = load_model(spark, tables_dir)
    scored = scored_candidates(load_log(spark, tables_dir, stored=True), model)
    features = [model_value(c).alias(c) for c in model.features]
    write_table(scored.select(*KEY, *features, "score", "rank", LABEL), path)
    return spark.read.parquet(path).select(*KEY, "score", "rank", LABEL)


def stored_or_scored(spark: SparkSession, tables_dir: str, predicted: str | None = None) -> DataFrame:
    """Predictions that ``make_predictions`` stored in the folder ``predicted``, or else newly made ones."""
    if predicted is None:
        return predictions(spark, tables_dir).select(*DEALT, *KEY, "score", "_rscore", "rank", LABEL)
    stored = spark.read.parquet(predicted)
    return stored.select(*KEY, "score", F.round("score", SCORE_DECIMALS).alias("_rscore"), "rank", LABEL)


def top_posts(scored: DataFrame, score: str, k: int = TOP_K) -> DataFrame:
    """The k best candidates of each request by score, ties by trackable_id; position from 1."""
    best = top_k(scored, by_request(scored), [F.col(score).desc(), F.col(POST).asc()], k)
    return best.select(USER, TIME, "position", POST, F.col(score).alias("score"), LABEL)


def top_k_posts(spark: SparkSession, tables_dir: str, k: int = TOP_K, predicted: str | None = None) -> DataFrame:
    """The ten candidate posts with the highest stored-model score (rounded to 9 decimals) per request."""
    return top_posts(stored_or_scored(spark, tables_dir, predicted), "_rscore", k)


def ratio_scored(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """Candidates scored by the post's trailing one-day open ratio as of the request (0 without history)."""
    requests, posts = requests_and_posts(log, dates)
    states = post_states(posts, post_popularity_table(_rows_of(log, posts, [POST])), ["post_last_1d_ratio"], [])
    score = F.coalesce(F.col("_v")["post_last_1d_ratio"], F.lit(0.0)).alias("score")
    return with_posts(requests, states).select(*DEALT, *KEY, opened(), score)


def daily_feed_top10(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """For each test request, the ten previous-day posts with the highest trailing one-day open ratio."""
    return top_posts(ratio_scored(load_log(spark, tables_dir, stored=True)), "score", k)


def rank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each request's candidates by trailing one-day open ratio, ties sharing the average rank."""
    scored = ratio_scored(load_log(spark, tables_dir, stored=True))
    ranked = average_rank(scored, by_request(scored), "score")
    return ranked.select(*KEY, "score", "rank", LABEL)


def feature_staleness(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """How old the as-of matched row is at request time, per lookup (viewer, post, viewer-post).

    One row per lookup: candidates, matched (candidates with a row at or before the request),
    and the mean, approximate median and maximum age in hours of the matched row.  A request is
    itself a row of its viewer, so the viewer's row is the latest one before the request.
    """
    requests, posts = requests_and_posts(log, dates)
    # A microsecond on, a row is only found by later requests.
    earlier = log.select(USER, F.timestamp_micros(F.unix_micros(TIME) + 1).alias(TIME), F.col(TIME).alias("user"))
    history = log.select(*KEY, F.col(TIME).alias("matched_at"))
    known = requests.join(look_up(requests.select(*REQUEST), earlier, [USER], ["user"], []), on=REQUEST, how="left")
    known = with_pairs(known, seen_pairs(requests, posts, log), history, ["matched_at"])
    found = with_posts(known, post_states(posts, history, ["matched_at"], []))
    matched = {"user": F.col("user"), "post": F.col("_v")["matched_at"], "user_post": F.col("_pairs")[F.col(POST)]["matched_at"]}
    rows = found.select(TIME, F.inline(F.array(*[F.struct(F.lit(name).alias("lookup"), at.alias("matched_at")) for name, at in matched.items()])))
    ages = rows.select("lookup", ((F.unix_micros(TIME) - F.unix_micros("matched_at")) / F.lit(3_600_000_000)).alias("age_hours"))
    return ages.groupBy("lookup").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count("age_hours").alias("matched"),
        F.avg("age_hours").alias("mean_age_hours"),
        F.percentile_approx("age_hours", 0.5, 10_000).alias("median_age_hours"),
        F.max("age_hours").alias("max_age_hours"),
    )


def feature_staleness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the impression each candidate's as-of features come from, per lookup."""
    return feature_staleness(load_log(spark, tables_dir, stored=True))


# ---------------------------------------------------------------- metrics


def per_request(scored: DataFrame, rscore: str = "_rscore", ks: tuple[int, ...] = (TOP_K,)) -> DataFrame:
    """Per request: candidates, opened, best rank and summed rank of opened posts, AP@k and hit@k.

    Candidates are ordered by rounded score descending, ties by trackable_id ascending.
    """
    order = [F.col(rscore).desc(), F.col(POST).asc()]
    group = by_request(scored)
    terms = precision_terms(scored, group, order, LABEL, list(ks))
    return terms.groupBy(*group).agg(F.count(F.lit(1)).alias("candidates"), *opened_figures(ks))


def opened_figures(ks: tuple[int, ...]) -> list[Column]:
    """Number of opened posts, their best and summed rank, AP@k and hit@k, over the rows of ``precision_terms``."""
    aggs = [
        F.count_if(F.col(LABEL)).alias("opened"),
        F.min(F.when(F.col(LABEL), F.col("rank"))).alias("best_rank"),
        F.sum(F.when(F.col(LABEL), F.col("rank"))).alias("_rank_sum"),
    ]
    for k in ks:
        aggs.append(F.sum(f"_ap_term_{k}").alias(f"ap_at_{k}"))
        aggs.append(F.max(F.when(F.col(LABEL) & (F.col("_pos") <= k), 1).otherwise(0)).alias(f"_hit_{k}"))
    return aggs


def model_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored model ranks the opened posts of each request."""
    score = F.round(load_model(spark, tables_dir).score(), SCORE_DECIMALS)
    return opened_places(load_log(spark, tables_dir, stored=True), {"click_model": score})


def request_figures(spark: SparkSession, tables_dir: str, predicted: str | None = None, ks: tuple[int, ...] = (TOP_K,)) -> DataFrame:
    """Figures of each request under the stored model, from stored predictions if given."""
    if predicted is None:
        return placed_requests(model_places(spark, tables_dir), ks)
    return per_request(stored_or_scored(spark, tables_dir, predicted), ks=ks)


def per_request_metrics(spark: SparkSession, tables_dir: str, predicted: str | None = None) -> DataFrame:
    """Per test request: candidate count, opens, best rank of an opened post and AP@10 under the stored model."""
    stats = request_figures(spark, tables_dir, predicted)
    return stats.select(USER, TIME, "candidates", "opened", "best_rank", "ap_at_10")


def summarise(stats: DataFrame, group: list | None = None, k: int = TOP_K) -> DataFrame:
    """requests, candidates, pooled mean rank of opened rows, MAP@k and hit rate at k (per group)."""
    aggs = [
        F.count(F.lit(1)).alias("requests"),
        F.sum("candidates").alias("candidates"),
        F.try_divide(F.sum("_rank_sum"), F.sum("opened").cast("double")).alias("mean_rank"),
        # Decimals add up to the same in any order.
        F.avg(F.col(f"ap_at_{k}").cast("decimal(20,18)")).cast("double").alias(f"map_at_{k}"),
        F.avg(F.col(f"_hit_{k}").cast("double")).alias(f"hit_rate_at_{k}"),
    ]
    return stats.groupBy(*(group or [])).agg(*aggs)


def evaluate_predictions(spark: SparkSession, tables_dir: str, predicted: str | None = None) -> DataFrame:
    """Mean rank, MAP@10 and hit rate at 10 of the stored model over all test requests (also logged)."""
    report = stored_copy(
        summarise(request_figures(spark, tables_dir, predicted)).select(
            F.col("requests").cast("long"), F.col("candidates").cast("long"), "mean_rank", "map_at_10", "hit_rate_at_10"
        )
    )
    row = report.first()
    if row is not None:
        LOG.info("mean rank %s, MAP@10 %s over %s requests", row["mean_rank"], row["map_at_10"], row["requests"])
    return report


def mean_rank(spark: SparkSession, tables_dir: str, predicted: str | None = None) -> DataFrame:
    """Mean average-tie rank of the opened candidates under the stored model, pooled over requests."""
    ranked = model_places(spark, tables_dir) if predicted is None else stored_or_scored(spark, tables_dir, predicted).where(F.col(LABEL))
    return ranked.agg(F.count(F.lit(1)).alias("opened_rows"), F.avg("rank").alias("mean_rank"))


def map_at_k(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = (1, 5, 10), predicted: str | None = None) -> DataFrame:
    """Mean average precision of the stored model's rankings at cutoffs 1, 5 and 10, one row per k."""
    stats = request_figures(spark, tables_dir, predicted, ks)
    one = stats.agg(F.count(F.lit(1)).alias("requests"), *[F.avg(f"ap_at_{k}").alias(f"m{k}") for k in ks])
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"m{k}").alias("map")) for k in ks])
    return one.select("requests", F.inline(pairs)).select("k", "requests", "map")


def ranking_by_day(spark: SparkSession, tables_dir: str, predicted: str | None = None) -> DataFrame:
    """Daily request count, pooled mean rank and MAP@10 of the stored model over the test days."""
    stats = request_figures(spark, tables_dir, predicted).withColumn("day", utc_date(TIME))
    return summarise(stats, ["day"]).select("day", "requests", "mean_rank", "map_at_10")


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Rows, mean score and observed open rate per fixed score band [b/bands, (b+1)/bands)."""
    band = F.least(F.lit(bands - 1), F.floor(F.col("score") * bands)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col(LABEL).cast("double")).alias("open_rate"),
    )


def score_calibration(spark: SparkSession, tables_dir: str, predicted: str | None = None) -> DataFrame:
    """The stored model's predicted open probability against the observed open rate in ten score bands."""
    return calibration(stored_or_scored(spark, tables_dir, predicted))


def roc_auc(scored: DataFrame, score: str = "_rscore", resolution: int = 1_000_000) -> DataFrame:
    """Area under the ROC curve over all (opened, unopened) pairs, tied pairs counting one half.

    Computed as a rank statistic without pairing rows: candidates are counted per distinct
    score, and the unopened candidates below each score come from a prefix sum split into
    fixed score buckets (a bucket table of at most ``resolution`` rows plus a window within
    each bucket), so no task ever holds all scores.
    """
    per_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(LABEL)).alias("_pos"), F.count_if(~F.col(LABEL)).alias("_neg")
    )
    per_score = per_score.withColumn("_b", F.floor(F.col("_s") * resolution))
    within = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("_neg_in", F.coalesce(F.sum("_neg").over(within), F.lit(0)))
    buckets = per_score.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_pre"))
    joined = per_score.join(buckets, on="_b")
    wins = F.col("_pos") * (F.col("_neg_pre") + F.col("_neg_in") + F.col("_neg") / 2.0)
    return joined.agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.try_divide(F.sum(wins), F.sum("_pos").cast("double") * F.sum("_neg").cast("double")).alias("auc"),
    )


def roc_auc_scores(spark: SparkSession, tables_dir: str, predicted: str | None = None) -> DataFrame:
    """Area under the ROC curve of the stored model's rounded scores on the test candidates."""
    return roc_auc(stored_or_scored(spark, tables_dir, predicted))


def request_sizes(log: DataFrame, dates: SplitDates = DATES) -> DataFrame:
    """Requests per number of candidates: each request has all pool posts of the day before it."""
    pool = pool_rows(log, dates)
    requests = positives(pool).where(F.col(TIME) >= instant(dates.test_start)).select(*REQUEST).distinct()
    by_day = requests.groupBy(F.date_sub(utc_date(TIME), 1).alias("creation_date")).agg(F.count(F.lit(1)).alias("_requests"))
    posts = daily_post_pool(pool).groupBy("creation_date").agg(F.count(F.lit(1)).alias("candidates"))
    return by_day.join(posts, on="creation_date").groupBy("candidates").agg(F.sum("_requests").alias("requests"))


def request_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many test requests have each number of candidates."""
    return request_sizes(load_log(spark, tables_dir))


def scored_requests(feats: DataFrame, scorers: Mapping[str, Column]) -> DataFrame:
    """Per scorer and request: candidates, opened posts, their summed rank, AP@10 and whether one is in the top ten."""
    entries = [F.struct(F.lit(name).alias("scorer"), score.alias("_rscore")) for name, score in scorers.items()]
    group = ["scorer", *by_request(feats)]
    long = feats.select(*dict.fromkeys([*group[1:], *KEY]), LABEL, F.inline(F.array(*entries)))
    ranked = average_rank(long, group, "_rscore")
    order = [F.col("_rscore").desc(), F.col(POST).asc()]
    terms = precision_terms(ranked, group, order, LABEL, [TOP_K])
    return terms.groupBy(*group).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col(LABEL)).alias("opened"),
        F.sum(F.when(F.col(LABEL), F.col("rank"))).alias("_rank_sum"),
        F.sum(f"_ap_term_{TOP_K}").alias(f"ap_at_{TOP_K}"),
        F.max(F.when(F.col(LABEL) & (F.col("_pos") <= TOP_K), 1).otherwise(0)).alias(f"_hit_{TOP_K}"),
    )


def compare_scorers(feats: DataFrame, scorers: Mapping[str, Column]) -> DataFrame:
    """Requests, mean rank, MAP@10 and hit rate of each scorer over the same candidates."""
    return summarise(scored_requests(feats, scorers), ["scorer"]).select(
        "scorer", F.col("requests").cast("long"), "mean_rank", "map_at_10", "hit_rate_at_10"
    )


def model_and_baseline(model: ClickModel) -> dict[str, Column]:
    """The click model's score and the post's one-day open ratio, rounded."""
    return {
        "post_last_1d_ratio": F.round(F.coalesce("post_last_1d_ratio", F.lit(0.0)), SCORE_DECIMALS),
        "click_model": F.round(model.score(), SCORE_DECIMALS),
    }


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored click model against the one-day open-ratio baseline on the same test requests."""
    log = load_log(spark, tables_dir, stored=True)
    return compare_scorers(candidate_features(log), model_and_baseline(load_model(spark, tables_dir)))


# DuckDB SQL stating what the jobs above return, used by the tests.
_RANKED = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE}, {sql.CANDIDATE_FEATURES_CTE}, {sql.scored_cte("candidate_features")},
ranked AS (
  SELECT *, round(score, 9) AS rscore,
    rank() OVER (PARTITION BY user_id, tracker_created_at ORDER BY round(score, 9) DESC)
      + (count(*) OVER (PARTITION BY user_id, tracker_created_at, round(score, 9)) - 1) / 2.0 AS rank
  FROM scored),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, tracker_created_at ORDER BY rscore DESC, trackable_id) AS pos,
    count(*) FILTER (WHERE has_been_opened) OVER (
      PARTITION BY user_id, tracker_created_at ORDER BY rscore DESC, trackable_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits,
    count(*) FILTER (WHERE has_been_opened) OVER (PARTITION BY user_id, tracker_created_at) AS opened_total
  FROM ranked),
per_request AS (
  SELECT user_id, tracker_created_at, count(*) AS candidates, count(*) FILTER (WHERE has_been_opened) AS opened,
    min(rank) FILTER (WHERE has_been_opened) AS best_rank,
    sum(rank) FILTER (WHERE has_been_opened) AS rank_sum,
    coalesce(sum(hits / pos) FILTER (WHERE has_been_opened AND pos <= 10), 0) / least(10, max(opened_total)) AS ap_at_10,
    coalesce(sum(hits / pos) FILTER (WHERE has_been_opened AND pos <= 5), 0) / least(5, max(opened_total)) AS ap_at_5,
    coalesce(sum(hits / pos) FILTER (WHERE has_been_opened AND pos <= 1), 0) / least(1, max(opened_total)) AS ap_at_1,
    bool_or(has_been_opened AND pos <= 10) AS hit
  FROM ordered GROUP BY ALL)"""

MODEL_PREDICTIONS_SQL = _RANKED + "\nSELECT trackable_id, user_id, tracker_created_at, score, rank, has_been_opened FROM ranked"

MODEL_TOP_TEN_SQL = _RANKED + """
SELECT user_id, tracker_created_at, pos AS position, trackable_id, rscore AS score, has_been_opened
FROM ordered WHERE pos <= 10"""

MODEL_MEAN_RANK_SQL = _RANKED + """
SELECT count(*) AS opened_rows, avg(rank) AS mean_rank FROM ranked WHERE has_been_opened"""

MODEL_MAP_SQL = _RANKED + """
SELECT k, requests, map FROM (
  SELECT 1 AS k, count(*) AS requests, avg(ap_at_1) AS map FROM per_request
  UNION ALL SELECT 5, count(*), avg(ap_at_5) FROM per_request
  UNION ALL SELECT 10, count(*), avg(ap_at_10) FROM per_request)"""

MODEL_SUMMARY_SQL = _RANKED + """
SELECT count(*) AS requests, sum(candidates) AS candidates, sum(rank_sum) / sum(opened) AS mean_rank,
  avg(ap_at_10) AS map_at_10, avg(CAST(hit AS DOUBLE)) AS hit_rate_at_10
FROM per_request"""

MODEL_PER_REQUEST_SQL = _RANKED + """
SELECT user_id, tracker_created_at, candidates, opened, best_rank, ap_at_10 FROM per_request"""

MODEL_BY_DAY_SQL = _RANKED + f"""
SELECT {sql.utc_date("tracker_created_at")} AS day, count(*) AS requests, sum(rank_sum) / sum(opened) AS mean_rank,
  avg(ap_at_10) AS map_at_10
FROM per_request GROUP BY ALL"""

MODEL_CALIBRATION_SQL = _RANKED + """
SELECT CAST(least(9, floor(10 * score)) AS INTEGER) AS band, count(*) AS rows, avg(score) AS mean_score,
  avg(CAST(has_been_opened AS DOUBLE)) AS open_rate
FROM ranked GROUP BY ALL"""

MODEL_AUC_SQL = _RANKED + """
SELECT count(*) FILTER (WHERE p.has_been_opened) AS positives, count(*) FILTER (WHERE NOT p.has_been_opened) AS negatives,
  (SELECT sum(CASE WHEN a.rscore > b.rscore THEN 1.0 WHEN a.rscore = b.rscore THEN 0.5 ELSE 0 END)
   FROM ranked a JOIN ranked b ON a.has_been_opened AND NOT b.has_been_opened)
  / nullif(count(*) FILTER (WHERE p.has_been_opened) * count(*) FILTER (WHERE NOT p.has_been_opened), 0) AS auc
FROM ranked p"""

REQUEST_SIZES_SQL = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE}
SELECT candidates, count(*) AS requests FROM (
  SELECT user_id, tracker_created_at, count(*) AS candidates FROM candidates GROUP BY ALL) GROUP BY ALL"""

_RATIO_RANKED = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE}, {sql.popularity_cte("pp", "post", [POST])},
scored AS (
  SELECT c.trackable_id, c.user_id, c.tracker_created_at, c.has_been_opened,
    coalesce(p.post_last_1d_ratio, 0.0) AS score
  FROM candidates c ASOF LEFT JOIN pp p
    ON c.trackable_id = p.trackable_id AND c.tracker_created_at >= p.tracker_created_at)"""

RATIO_TOP_TEN_SQL = _RATIO_RANKED + """
SELECT * FROM (
  SELECT user_id, tracker_created_at,
    row_number() OVER (PARTITION BY user_id, tracker_created_at ORDER BY score DESC, trackable_id) AS position,
    trackable_id, score, has_been_opened FROM scored)
WHERE position <= 10"""

RATIO_RANKS_SQL = _RATIO_RANKED + """
SELECT trackable_id, user_id, tracker_created_at, score,
  rank() OVER (PARTITION BY user_id, tracker_created_at ORDER BY score DESC)
    + (count(*) OVER (PARTITION BY user_id, tracker_created_at, score) - 1) / 2.0 AS rank,
  has_been_opened
FROM scored"""

ASOF_USER_SQL = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE}, {sql.CANDIDATE_FEATURES_CTE}
SELECT trackable_id, user_id, tracker_created_at, {sql.USER_COLUMNS} FROM candidate_features"""

ASOF_POST_SQL = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE}, {sql.CANDIDATE_FEATURES_CTE}
SELECT trackable_id, user_id, tracker_created_at, {sql.POST_BASE_COLUMNS}, {sql.AFFINITY_NAMES}, {sql.POST_POP_NAMES}
FROM candidate_features"""

ASOF_USER_POST_SQL = f"""WITH {sql.LOG_CTE}, {sql.CANDIDATES_CTE}, {sql.CANDIDATE_FEATURES_CTE}
SELECT trackable_id, user_id, tracker_created_at, {sql.PAIR_POP_NAMES} FROM candidate_features"""
