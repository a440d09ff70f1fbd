"""Keep-first deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.session import stored_copy

#: Repeated keys that are sent to every task, as hashes of eight bytes.
MOST_REPEATED = 4_000_000


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per distinct key: the row that sorts first by ``order`` (ascending).

    Planned as a hash shuffle on the key and a per-key group limit, so the result does not
    depend on file order or partitioning.  ``order`` must be unique within a key to be
    deterministic (an ingest sequence number is).  Keys spread the rows: a hot post does not
    concentrate the work because the key also holds the viewer and the instant.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def keep_first_of_repeats(df: DataFrame, keys: list[str], order: list[str], most: int = MOST_REPEATED) -> DataFrame:
    """As ``keep_first``, for wide stored tables in which most keys occur once.

    Only a hash of each key is shuffled to find those that may repeat.  Their rows alone are then
    compared in full and stored; all others pass through where they are.  A table with more than
    ``most`` repeated hashes is shuffled whole.  ``df`` is read several times.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    # Nearly all hashes differ, so counting them before the shuffle would only fill the memory of the tasks that read.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = hashed.select("_hash").repartition(parts, "_hash").groupBy("_hash").count()
    repeated = stored_copy(counted.where(F.col("count") > 1).select("_hash"))
    if repeated.count() > most:
        return keep_first(df, keys, order)
    repeated = F.broadcast(repeated)
    first = stored_copy(keep_first(hashed.join(repeated, on="_hash", how="left_semi").drop("_hash"), keys, order))
    return hashed.join(repeated, on="_hash", how="left_anti").drop("_hash").unionByName(first)
