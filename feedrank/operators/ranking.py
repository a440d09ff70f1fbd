"""Ranking within requests: average-tie ranks, top-k lists and average precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def average_rank(df: DataFrame, group: list[str], score: str, out: str = "rank") -> DataFrame:
    """Rank by descending score from 1 within each group; tied rows share the mean of their positions.

    rank() gives the first position of a tie and a running count over a range frame (which
    takes in all peers) gives the last, so one window sort yields both.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    last_pos = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, (F.rank().over(w) + last_pos) / F.lit(2.0))


def ordered_positions(df: DataFrame, group: list[str], order: list[Column], out: str = "position") -> DataFrame:
    """A 1-based position within each group under a total order."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, out: str = "position") -> DataFrame:
    """The first k rows of each group under a total order, with their 1-based position.

    The filter on row_number is planned as a per-group limit on both sides of the shuffle.
    """
    return ordered_positions(df, group, order, out).where(F.col(out) <= k)


def places(marked: DataFrame, group: list[str], marks: str, item: str, scores: list[str]) -> DataFrame:
    """Places of a few marked items among all items of their group, counted in one pass instead of by sorting.

    Each row is an item with its ``scores``; ``marks`` holds, on every row of a group, the marked items
    as structs of ``item`` and their scores.  One row per group, marked item and score column
    (``scorer``): the group's size ``candidates``, the ``rank`` as in ``average_rank``, and the
    ``position`` by descending score, ties by item.
    """
    rows = marked.select(*group, F.col(item).alias("_item"), *scores, F.explode(marks).alias("_mark"))
    counts = [F.count(F.lit(1)).alias("candidates")]
    for k, score in enumerate(scores):
        own, tied = F.col("_mark")[score], F.col(score) == F.col("_mark")[score]
        counts += [F.count_if(F.col(score) > own).alias(f"_above{k}"), F.count_if(tied).alias(f"_tied{k}"),
                   F.count_if(tied & (F.col("_item") < F.col("_mark")[item])).alias(f"_ahead{k}")]
    counted = rows.groupBy(*group, F.col("_mark")[item].alias(item)).agg(*counts)
    found = [F.struct(F.lit(score).alias("scorer"), (F.col(f"_above{k}") + (F.col(f"_tied{k}") + 1) / F.lit(2.0)).alias("rank"),
                      (F.col(f"_above{k}") + F.col(f"_ahead{k}") + 1).alias("position")) for k, score in enumerate(scores)]
    return counted.select(*group, item, "candidates", F.inline(F.array(*found)))


def precision_terms(df: DataFrame, group: list[str], order: list[Column], label: str, ks: list[int], position: str | None = None) -> DataFrame:
    """Per row: position, opened-so-far, the request's opened total and its AP@k contribution for each k.

    AP@k = sum over positions i <= k holding an opened item of (opened among first i) / i,
    divided by min(k, opened in the group).  If the column ``position`` holds the rows' positions
    already, rows that aren't opened may be missing.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    hit = F.col(label).cast("int")
    df = df.withColumn("_pos", F.col(position) if position else F.row_number().over(w))
    df = df.withColumn("_hits", F.sum(hit).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("_opened", F.sum(hit).over(Window.partitionBy(*group)))
    for k in ks:
        term = F.when(F.col(label) & (F.col("_pos") <= k), F.col("_hits") / F.col("_pos")).otherwise(F.lit(0.0))
        df = df.withColumn(f"_ap_term_{k}", F.try_divide(term, F.least(F.lit(k), F.col("_opened"))))
    return df


def average_precision(df: DataFrame, group: list[str], order: list[Column], label: str, ks: list[int]) -> DataFrame:
    """One row per group with ``ap_at_<k>`` for each k; groups without an opened row get null."""
    terms = precision_terms(df, group, order, label, ks)
    aggs = [F.sum(f"_ap_term_{k}").alias(f"ap_at_{k}") for k in ks]
    return terms.groupBy(*group).agg(*aggs)
