"""Backward as-of join: attach to each left row the latest right row of the same key at or before it.

Spark has no public as-of join, and the textbook form (union, then carry the last right row
forward over a window partitioned by the key) puts every row of a popular key in one task.
This operator partitions by (key, time bucket) instead:

1. Left and right rows are unioned and ordered within each (key, bucket); the last right
   payload at or before each left row is carried forward (an exact time match counts).
2. For left rows with no right row earlier in their bucket, the last right row of all
   earlier buckets is looked up from a per-key bucket table of at most (span / width) rows.

The payload is carried as one struct, so a null field of the matched row stays null instead
of being filled from an older row.  Right rows with a null key or time never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrank.functions.time import micros
from feedrank.schema import HOUR_MICROS


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    payload: list[str],
    tiebreak: list[str] | None = None,
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Left rows with the payload columns of the latest right row with the same ``by`` values and
    ``right_time <= left_time``; among right rows tied on time the greatest ``tiebreak`` wins.

    Every left row is kept once; unmatched rows get nulls.  Payload names must not clash with
    left column names.
    """
    tiebreak = tiebreak or []
    left_cols = left.columns
    r = right.where(F.col(right_time).isNotNull())
    for k in by:
        r = r.where(F.col(k).isNotNull())
    tb = F.struct(*[F.col(c) for c in tiebreak]) if tiebreak else F.lit(None).cast("struct<_:int>")
    right_rows = r.select(
        *[F.col(k) for k in by],
        micros(right_time).alias("_x"),
        F.lit(0).alias("_kind"),
        tb.alias("_tb"),
        F.struct(*[F.col(c) for c in payload]).alias("_rv"),
        F.lit(None).cast(_struct_type(left)).alias("_l"),
    )
    left_rows = left.select(
        *[F.col(k) for k in by],
        micros(left_time).alias("_x"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(right_rows.schema["_tb"].dataType).alias("_tb"),
        F.lit(None).cast(right_rows.schema["_rv"].dataType).alias("_rv"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    )
    rows = right_rows.unionByName(left_rows).withColumn("_b", F.floor(F.col("_x") / F.lit(bucket_micros)))

    running = Window.partitionBy(*by, "_b").orderBy("_x", "_kind", "_tb").rowsBetween(Window.unboundedPreceding, 0)
    matched = rows.select(
        *by, "_b", "_kind", "_l", F.last("_rv", ignorenulls=True).over(running).alias("_hit")
    ).where(F.col("_kind") == 1)

    # Last right row of each bucket (every bucket holding left or right rows), then the last
    # right row of all earlier buckets of the key: at most (span / bucket width) rows per key.
    right_order = F.when(F.col("_kind") == 0, F.struct("_x", "_tb"))
    buckets = rows.groupBy(*by, "_b").agg(F.max_by("_rv", right_order).alias("_last"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*by, "_b", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    joined = matched.join(carry, on=[*by, "_b"], how="left")
    value = F.coalesce(F.col("_hit"), F.col("_carry"))
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols], *[value[c].alias(c) for c in payload])


def _struct_type(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
