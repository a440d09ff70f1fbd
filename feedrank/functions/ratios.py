"""Ratios that stay defined on empty denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def open_ratio(clicks: Column | str, views: Column | str) -> Column:
    """clicks / views as a double, 0 without views."""
    c = F.col(clicks) if isinstance(clicks, str) else clicks
    v = F.col(views) if isinstance(views, str) else views
    return F.coalesce(F.try_divide(c.cast("double"), v.cast("double")), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def normalised_platform(col: Column | str) -> Column:
    """Platform trimmed and lower-cased; null or empty becomes 'unknown'."""
    c = F.lower(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)
