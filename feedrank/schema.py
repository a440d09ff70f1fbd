"""Column names, the typed tracker schema and the click model's feature order.

All jobs take column names from here so that a renamed tracker field is a one-line change.
"""

from __future__ import annotations

from pyspark.sql import types as T

POST = "trackable_id"
USER = "user_id"
TIME = "tracker_created_at"
LABEL = "has_been_opened"
SEQ = "ingest_seq"

# An impression is identified by the post, the viewer and the instant it was shown.
KEY = [POST, USER, TIME]
# A ranking request is one viewer at one instant.
REQUEST = [USER, TIME]

_BOOL = T.BooleanType()
_LONG = T.LongType()
_STR = T.StringType()
_DBL = T.DoubleType()
_ARR = T.ArrayType(T.DoubleType())

# The 39 tracker fields in log order, with their types.
TRACKER_FIELDS: list[tuple[str, T.DataType]] = [
    (POST, _STR),
    (USER, _STR),
    (TIME, T.TimestampType()),
    (LABEL, _BOOL),
    ("user_is_mom", _BOOL),
    ("user_is_pregnant", _BOOL),
    ("user_is_trying", _BOOL),
    ("user_country_code", _STR),
    ("days_since_user_account_creation", _LONG),
    ("user_pregnancy_current_day", _LONG),
    ("user_pregnancy_current_week", _LONG),
    ("user_pregnancy_current_month", _LONG),
    ("user_pregnancy_current_trimester", _LONG),
    ("user_department", _STR),
    ("platform", _STR),
    ("user_followings_count", _LONG),
    ("user_posts_count", _LONG),
    ("user_received_comments_count", _LONG),
    ("user_pictures_count", _LONG),
    ("user_likes_count", _LONG),
    ("user_children_count", _LONG),
    ("user_children_age_month", _ARR),
    ("post_age_in_minutes", _LONG),
    ("author_children_count", _LONG),
    ("author_amenorrhea_week", _LONG),
    ("post_comments_count", _LONG),
    ("post_likes_count", _LONG),
    ("survey_answers_count", _LONG),
    ("has_picture", _BOOL),
    ("has_text", _BOOL),
    ("has_video", _BOOL),
    ("author_department", _STR),
    ("author_age", _DBL),
    ("author_children_age_month", _ARR),
    ("author_children_age_year", _ARR),
    ("user_age", _LONG),
    ("user_is_trying_since_days", _LONG),
    ("direct_reports_count", _LONG),
    ("author_maternity_stage", _STR),
]
TRACKER_COLUMNS = [name for name, _ in TRACKER_FIELDS]

# The stored log carries its position in the delivered log first.
LOG_COLUMNS = [SEQ] + TRACKER_COLUMNS
LOG_SCHEMA = T.StructType(
    [T.StructField(SEQ, _LONG, False)] + [T.StructField(n, t, True) for n, t in TRACKER_FIELDS]
)

# Viewer attributes copied into the feature table (17 columns, in feature-table order).
USER_FEATURES = [
    "user_is_mom",
    "user_is_pregnant",
    "user_is_trying",
    "user_country_code",
    "days_since_user_account_creation",
    "user_pregnancy_current_day",
    "user_pregnancy_current_week",
    "user_pregnancy_current_month",
    "user_pregnancy_current_trimester",
    "platform",
    "user_department",
    "user_followings_count",
    "user_posts_count",
    "user_received_comments_count",
    "user_pictures_count",
    "user_likes_count",
    "user_children_count",
]

# Post attributes copied into the feature table (11 columns).
POST_BASE_FEATURES = [
    "post_age_in_minutes",
    "author_children_count",
    "post_comments_count",
    "post_likes_count",
    "survey_answers_count",
    "has_picture",
    "has_text",
    "has_video",
    "author_department",
    "author_age",
    "author_amenorrhea_week",
]

# Viewer-author children affinity flags.
AFFINITY_FEATURES = [
    "author_has_same_age_children",
    "author_has_same_age_month_children",
    "author_has_older_children",
]

# Trailing windows in days of 24 hours, by name.
WINDOWS: dict[str, int] = {"1d": 1, "7d": 7, "28d": 28}
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def popularity_columns(prefix: str, windows: dict[str, int] = WINDOWS) -> list[str]:
    """Names of the views, clicks and ratio columns for each window, e.g. post_last_1d_ratio."""
    cols = []
    for name in windows:
        cols += [f"{prefix}_last_{name}_views_count", f"{prefix}_last_{name}_clicks_count", f"{prefix}_last_{name}_ratio"]
    return cols


POST_POPULARITY = popularity_columns("post")
USER_POST_POPULARITY = popularity_columns("user_post")

# Feature groups of the wide table, with the key each group is looked up by.
FEATURE_GROUPS: dict[str, list[str]] = {
    "base_features": USER_FEATURES + POST_BASE_FEATURES,
    "extra_features": AFFINITY_FEATURES,
    "post_popularity": POST_POPULARITY,
    "user_post_popularity": USER_POST_POPULARITY,
}
FEATURE_COLUMNS = USER_FEATURES + POST_BASE_FEATURES + AFFINITY_FEATURES + POST_POPULARITY + USER_POST_POPULARITY

# Features looked up by post for a ranking candidate: base post columns, affinity and popularity.
POST_LOOKUP_FEATURES = POST_BASE_FEATURES + AFFINITY_FEATURES + POST_POPULARITY

_FEATURE_TYPES = dict(TRACKER_FIELDS)
_FEATURE_TYPES.update({c: _BOOL for c in AFFINITY_FEATURES})
_FEATURE_TYPES.update({c: (_DBL if c.endswith("_ratio") else _LONG) for c in POST_POPULARITY + USER_POST_POPULARITY})


def numeric_features(columns: list[str]) -> list[str]:
    """The model-ready subset of feature columns: everything but strings, in the given order."""
    return [c for c in columns if not isinstance(_FEATURE_TYPES[c], T.StringType)]


MODEL_FEATURES = numeric_features(FEATURE_COLUMNS)
INTERCEPT = "__intercept__"

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("position", _LONG, False),
        T.StructField("feature_name", _STR, False),
        T.StructField("feature_group", _STR, False),
        T.StructField("train_mean", _DBL, True),
        T.StructField("train_std", _DBL, True),
        T.StructField("weight", _DBL, False),
    ]
)


def feature_entity(name: str) -> str:
    """Which entity a model feature is looked up by: user, post or user_post."""
    if name in USER_FEATURES:
        return "user"
    if name in USER_POST_POPULARITY:
        return "user_post"
    return "post"
