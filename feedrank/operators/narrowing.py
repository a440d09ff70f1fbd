"""Leaving out rows that no later join can match, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.session import stored_copy

#: Keys that are sent to every task, as hashes of eight bytes.
MOST_SENT = 1_000_000


def possible_matches(rows: DataFrame, wanted: DataFrame, keys: list[str], most: int = MOST_SENT) -> DataFrame:
    """All rows whose ``keys`` are in ``wanted``; a few others may remain, so a join must follow.

    Up to ``most`` keys are sent to every task as hashes, and rows are judged where they are read.
    More keys take an exact semi-join, for which both sides are shuffled.
    """
    hashes = stored_copy(wanted.select(F.xxhash64(*keys).alias("_hash")).distinct())
    if hashes.count() > most:
        return rows.join(wanted.select(*keys).distinct(), on=keys, how="left_semi")
    return rows.withColumn("_hash", F.xxhash64(*keys)).join(F.broadcast(hashes), on="_hash", how="left_semi").drop("_hash")
