"""A join on a low-cardinality key that gives every row on one side a whole set of the other.

Candidate generation joins every request of a day to every post of the previous day.  The join
key (a date) has few values, so a plain shuffle join would put a whole day in one task.  Both
sides are salted instead: each day is spread over as many tasks as the session shuffles into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fanout_join(big: DataFrame, small: DataFrame, on: list[tuple[str, str]], salts: int | None = None, keep_salt: bool = False) -> DataFrame:
    """Inner join ``big`` to ``small`` on pairs (big column, small column).

    Each big row gets a salt from a hash of its columns, and small rows come once per salt, so no
    task holds more than its share of a day.  All that a big row gets is made in one task: with
    ``keep_salt``, later steps that also group by the big columns of ``on`` and ``_salt`` need no shuffle.
    """
    parts = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = salts or parts
    hashed = [f.name for f in big.schema.fields if not isinstance(f.dataType, T.MapType)]  # maps have no hash
    left = big.withColumn("_salt", F.pmod(F.xxhash64(*hashed), F.lit(salts)))
    right = small.withColumn("_salt_of", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    same = [left[b] == right[s] for b, s in on] + [left["_salt"] == right["_salt_of"]]
    # Far more rows come out than go in, so Spark must not merge parts by what goes in.
    left = left.repartition(parts, *[b for b, _ in on], "_salt")
    joined = left.join(right.hint("merge"), on=same, how="inner").drop("_salt_of")
    return joined if keep_salt else joined.drop("_salt")
