"""Children-age expressions behind the viewer-author affinity flags.

Null lists count as empty and null elements are ignored, so every flag is a definite boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(months: Column | str) -> Column:
    """Each age in months floor-divided by 12, as doubles, order kept; null elements stay null."""
    return F.transform(_col(months), lambda m: F.floor(m / 12).cast("double"))


def _clean(values: Column) -> Column:
    return F.filter(F.coalesce(values, F.array().cast("array<double>")), lambda x: x.isNotNull())


def lists_overlap(a: Column | str, b: Column | str) -> Column:
    """The two lists share a value; false when either is null or empty."""
    return F.coalesce(F.arrays_overlap(_clean(_col(a)), _clean(_col(b))), F.lit(False))


def eldest_is_older(author_years: Column | str, user_months: Column | str) -> Column:
    """The author's eldest child is strictly older, in whole years, than the viewer's; empty counts as -1."""
    author_max = F.coalesce(F.array_max(_clean(_col(author_years))), F.lit(-1.0))
    user_max = F.coalesce(F.array_max(_clean(age_years(_col(user_months)))), F.lit(-1.0))
    return author_max > user_max


def same_age_children(author_years: Column | str, user_months: Column | str) -> Column:
    return lists_overlap(author_years, age_years(_col(user_months)))


def same_age_month_children(author_months: Column | str, user_months: Column | str) -> Column:
    return lists_overlap(author_months, user_months)


def list_length(values: Column | str) -> Column:
    """Number of elements, null elements included; a null list has length 0."""
    return F.when(_col(values).isNull(), F.lit(0)).otherwise(F.size(_col(values)))
