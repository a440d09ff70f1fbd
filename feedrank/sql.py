"""Building blocks for the DuckDB SQL that states what the jobs return.

The statements run over views named after the stored tables (feed_impressions,
impression_lines, click_model_weights).  Dates and day arithmetic use epoch microseconds so
they do not depend on the DuckDB time zone setting.
"""

from __future__ import annotations

from feedrank.functions.time import instant_micros

DAY_US = 86_400_000_000

# The log with one row per KEY: the line with the smallest ingest_seq.
LOG_CTE = """log AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trackable_id, user_id, tracker_created_at ORDER BY ingest_seq) AS _rn
    FROM feed_impressions)
  WHERE _rn = 1)"""


def utc_date(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({expr}) / {DAY_US}) AS INTEGER))"


def creation_date(t: str = "tracker_created_at", age: str = "post_age_in_minutes") -> str:
    return f"(DATE '1970-01-01' + CAST(floor((epoch_us({t}) - {age} * 60000000) / {DAY_US}) AS INTEGER))"


def us(day: str) -> int:
    return instant_micros(day)


def between(expr: str, start: str, end: str) -> str:
    return f"(epoch_us({expr}) BETWEEN {us(start)} AND {us(end)})"


def popularity_select(prefix: str, keys: list[str], point: str = "p", rows: str = "l") -> str:
    """Column list counting rows of the same keys in [t - w, t) for w = 1, 7, 28 days."""
    cols = []
    for name, days in (("1d", 1), ("7d", 7), ("28d", 28)):
        inside = f"epoch_us({rows}.tracker_created_at) >= epoch_us({point}.tracker_created_at) - {days * DAY_US}"
        views = f"count({rows}.tracker_created_at) FILTER (WHERE {inside})"
        clicks = f"count({rows}.tracker_created_at) FILTER (WHERE {inside} AND {rows}.has_been_opened)"
        cols += [
            f"{views} AS {prefix}_last_{name}_views_count",
            f"{clicks} AS {prefix}_last_{name}_clicks_count",
            f"coalesce(CAST({clicks} AS DOUBLE) / nullif({views}, 0), 0.0) AS {prefix}_last_{name}_ratio",
        ]
    return ", ".join(cols)


def popularity_cte(name: str, prefix: str, keys: list[str]) -> str:
    """A CTE with one row per distinct (keys, time) of the log and its trailing counts."""
    key_list = ", ".join(keys)
    on = " AND ".join(f"l.{k} = p.{k}" for k in keys)
    return f"""{name} AS (
  SELECT {", ".join(f"p.{k}" for k in keys)}, p.tracker_created_at, {popularity_select(prefix, keys)}
  FROM (SELECT DISTINCT {key_list}, tracker_created_at FROM log) p
  LEFT JOIN log l ON {on}
    AND epoch_us(l.tracker_created_at) < epoch_us(p.tracker_created_at)
    AND epoch_us(l.tracker_created_at) >= epoch_us(p.tracker_created_at) - {28 * DAY_US}
  GROUP BY ALL)"""


# Pool, positives, previous-day post pool and the ranking candidates of the test requests.
POOL_START, TEST_START, TEST_END = "2023-01-27", "2023-01-28", "2023-02-01"
CANDIDATES_CTE = f"""pool AS (
  SELECT *, {creation_date()} AS creation_date FROM log WHERE {between("tracker_created_at", POOL_START, TEST_END)}),
positives AS (
  SELECT * FROM pool WHERE has_been_opened AND creation_date + 1 = {utc_date("tracker_created_at")}),
pool_posts AS (
  SELECT DISTINCT creation_date, trackable_id FROM pool WHERE creation_date IS NOT NULL),
requests AS (
  SELECT DISTINCT user_id, tracker_created_at FROM positives
  WHERE epoch_us(tracker_created_at) >= {us(TEST_START)}),
candidates AS (
  SELECT pp.trackable_id, r.user_id, r.tracker_created_at,
    EXISTS (SELECT 1 FROM positives q WHERE q.user_id = r.user_id
            AND q.tracker_created_at = r.tracker_created_at AND q.trackable_id = pp.trackable_id) AS has_been_opened
  FROM requests r JOIN pool_posts pp ON pp.creation_date = {utc_date("r.tracker_created_at")} - 1)"""


def clean(col: str) -> str:
    return f"list_filter(coalesce({col}, []::DOUBLE[]), lambda x: x IS NOT NULL)"


AFFINITY_COLUMNS = f"""
  coalesce(list_has_any({clean("author_children_age_year")},
    list_transform({clean("user_children_age_month")}, lambda m: floor(m / 12))), false) AS author_has_same_age_children,
  coalesce(list_has_any({clean("author_children_age_month")}, {clean("user_children_age_month")}), false)
    AS author_has_same_age_month_children,
  coalesce(list_max({clean("author_children_age_year")}), -1)
    > coalesce(list_max(list_transform({clean("user_children_age_month")}, lambda m: floor(m / 12))), -1)
    AS author_has_older_children"""


USER_COLUMNS = """user_is_mom, user_is_pregnant, user_is_trying, user_country_code, days_since_user_account_creation,
  user_pregnancy_current_day, user_pregnancy_current_week, user_pregnancy_current_month,
  user_pregnancy_current_trimester, platform, user_department, user_followings_count, user_posts_count,
  user_received_comments_count, user_pictures_count, user_likes_count, user_children_count"""
POST_BASE_COLUMNS = """post_age_in_minutes, author_children_count, post_comments_count, post_likes_count,
  survey_answers_count, has_picture, has_text, has_video, author_department, author_age, author_amenorrhea_week"""
AFFINITY_NAMES = "author_has_same_age_children, author_has_same_age_month_children, author_has_older_children"


def _names(prefix: str) -> str:
    return ", ".join(f"{prefix}_last_{w}_{k}" for w in ("1d", "7d", "28d") for k in ("views_count", "clicks_count", "ratio"))


POST_POP_NAMES = _names("post")
PAIR_POP_NAMES = _names("user_post")


def _qualified(alias: str, names: str) -> str:
    return ", ".join(f"{alias}.{n.strip()}" for n in names.replace("\n", " ").split(",") if n.strip())


# Candidate features looked up as of the request time.  DuckDB's ASOF JOIN has no tiebreak,
# so the right sides are first reduced to one row per (key, time): greatest post for the
# viewer lookup, greatest viewer for the post lookup.
CANDIDATE_FEATURES_CTE = f"""{popularity_cte("pp", "post", ["trackable_id"])},
{popularity_cte("up", "user_post", ["trackable_id", "user_id"])},
user_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT user_id, tracker_created_at, {USER_COLUMNS},
      row_number() OVER (PARTITION BY user_id, tracker_created_at ORDER BY trackable_id DESC) AS _rn FROM log)
  WHERE _rn = 1),
post_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT l.trackable_id, l.tracker_created_at, {_qualified("l", POST_BASE_COLUMNS)}, {AFFINITY_COLUMNS},
      {_qualified("pp", POST_POP_NAMES)},
      row_number() OVER (PARTITION BY l.trackable_id, l.tracker_created_at ORDER BY l.user_id DESC) AS _rn
    FROM log l JOIN pp USING (trackable_id, tracker_created_at))
  WHERE _rn = 1),
candidate_features AS (
  SELECT c.trackable_id, c.user_id, c.tracker_created_at, c.has_been_opened,
    {_qualified("u", USER_COLUMNS)}, {_qualified("p", POST_BASE_COLUMNS)}, {_qualified("p", AFFINITY_NAMES)},
    {_qualified("p", POST_POP_NAMES)}, {_qualified("q", PAIR_POP_NAMES)}
  FROM candidates c
  ASOF LEFT JOIN user_rows u ON c.user_id = u.user_id AND c.tracker_created_at >= u.tracker_created_at
  ASOF LEFT JOIN post_rows p ON c.trackable_id = p.trackable_id AND c.tracker_created_at >= p.tracker_created_at
  ASOF LEFT JOIN up q ON c.trackable_id = q.trackable_id AND c.user_id = q.user_id
    AND c.tracker_created_at >= q.tracker_created_at)"""


def scored_cte(features_table: str, name: str = "scored") -> str:
    """Scores of the stored model: z = intercept + sum of weight * (x - mean) / std over usable terms."""
    from feedrank.schema import MODEL_FEATURES

    pairs = ", ".join(f"struct_pack(feature_name := '{c}', x := CAST({c} AS DOUBLE))" for c in MODEL_FEATURES)
    return f"""_long AS (
  SELECT trackable_id, user_id, tracker_created_at, u.feature_name AS feature_name, u.x AS x
  FROM (SELECT trackable_id, user_id, tracker_created_at, unnest([{pairs}]) AS u FROM {features_table})),
_z AS (
  SELECT l.trackable_id, l.user_id, l.tracker_created_at,
    sum(CASE WHEN w.train_std IS NULL OR w.train_std = 0 OR isnan(w.train_std) THEN 0.0
             ELSE w.weight * (coalesce(l.x, 0.0) - w.train_mean) / w.train_std END) AS s
  FROM _long l JOIN click_model_weights w ON w.feature_name = l.feature_name AND w.position > 0
  GROUP BY ALL),
{name} AS (
  SELECT t.*, 1.0 / (1.0 + exp(-(z.s + (SELECT weight FROM click_model_weights WHERE position = 0)))) AS score
  FROM {features_table} t JOIN _z z USING (trackable_id, user_id, tracker_created_at))"""
