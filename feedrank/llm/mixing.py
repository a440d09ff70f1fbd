"""Mixing sources to target weights: how often each document appears in a training mix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedrank.llm import tables

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Documents of one source that are rounded together; a source with more is split into as many blocks as it needs.
ROUNDED_TOGETHER = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(tables.WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """source_key, documents, source_size and target of each source of ``sized`` (source_key, size).

    Sources share the total size by weight.  None gets more than most_copies times its own size;
    what it can't take goes to the others by weight, until none is above.
    """
    sources = sized.groupBy("source_key").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    ordered = tables.materialize(sources.orderBy("source_key").withColumn("place", F.monotonically_increasing_id()))
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    before, offsets = 0, {}
    for row in ordered.groupBy(part.alias("part")).count().orderBy("part").toLocalIterator():  # one row per partition
        offsets[row.part], before = before, before + row["count"]
    offset = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])[part] if offsets else F.lit(0)
    weight = F.array(*map(F.lit, map(float, weights)))[((offset + within) % len(weights)).cast("int")]
    weighted = tables.materialize(ordered.select("source_key", "documents", "source_size", weight.alias("weight"), (F.col("source_size") * most_copies).cast("double").alias("most")))
    share, before = 0.0, None
    while share != before:
        before, full = share, F.col("most") < share * F.col("weight")
        sums = weighted.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("most"))).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        share = max(share, ((sums["all"] or 0) - (sums["taken"] or 0.0)) / sums["weight"]) if sums["weight"] else share
    return weighted.select("source_key", "documents", "source_size", F.least("most", F.col("weight") * share).alias("target"))


def tilts(sized: DataFrame, targets: DataFrame, most_copies: int = MOST_COPIES, tolerance: float = 1e-6) -> DataFrame:
    """source_key and tilt: document rates min(most_copies, exp(tilt * size)) add up to each source's target.

    Of all rates that meet the token constraints, exponentially tilted ones stay closest in
    entropy to taking every document once.  The dual has one variable per source; each Newton
    step is one aggregation over the distinct (source, size) pairs.  Steps that leave the interval
    known to hold the solution are replaced by its middle.
    """
    pairs = tables.materialize(sized.where("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n")))
    # Sizes are measured in units of the source's largest, so that a tilt of a few units spans all cases.
    units = pairs.groupBy("source_key").agg(F.max("size").alias("unit"))
    limit = float(np.log(most_copies))
    state = targets.where("source_size > 0").join(units, "source_key").select(
        "source_key", "target", "unit", F.lit(0.0).alias("x"),
        F.when(F.col("target") < F.col("source_size"), -F.lit(float("inf"))).otherwise(0.0).alias("low"),
        # From here on even a document of one word has the highest rate.
        F.when(F.col("target") < F.col("source_size"), 0.0).otherwise(limit * F.col("unit")).alias("high"),
        (F.col("target") >= F.col("source_size") * most_copies * (1 - tolerance)).alias("done"))
    state = tables.materialize(state.withColumn("x", F.when(F.col("done"), F.col("high")).otherwise(F.col("x"))))
    while state.where("not done").limit(1).count():
        exponent = F.col("x") * F.col("size") / F.col("unit")
        rate = F.exp(F.least(exponent, F.lit(limit))) * F.col("size") * F.col("n")
        slope = F.when(exponent < limit, rate * F.col("size") / F.col("unit")).otherwise(0.0)
        sums = pairs.join(state.where("not done").select("source_key", "x", "unit"), "source_key").groupBy("source_key").agg(F.sum(rate).alias("mass"), F.sum(slope).alias("slope"))
        over = F.col("mass") - F.col("target")
        low, high = F.when(over < 0, F.col("x")).otherwise(F.col("low")), F.when(over > 0, F.col("x")).otherwise(F.col("high"))
        step = F.col("x") - over / F.when(F.col("slope") > 0, F.col("slope"))
        middle = F.when(F.col("low") == -float("inf"), 2 * F.col("x") - 1).otherwise((F.col("low") + F.col("high")) / 2)
        met = F.abs(over) <= tolerance * F.col("target")
        moved = (state.join(sums, "source_key", "left").withColumns({"low": low, "high": high})
                 .withColumn("next", F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise(middle))
                 .withColumn("stuck", F.col("high") - F.col("low") <= 1e-12 * (1 + F.abs("x"))))
        state = tables.materialize(moved.select("source_key", "target", "unit", F.when(F.col("done") | met, F.col("x")).otherwise(F.col("next")).alias("x"),
                                                "low", "high", (F.col("done") | F.coalesce(met | F.col("stuck"), F.lit(True))).alias("done")))
    # Sums of floating-point numbers vary in their last digits between runs; nine digits don't.
    return state.select("source_key", (F.round("x", 9) / F.col("unit")).alias("tilt"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target and copies.

    A document's size is its number of words.  Rates are rounded to whole copies from the largest
    document to the smallest, each passing its rounding error in words on to the next, so that a
    source's words meet its target to within about its smallest documents.  No document is taken
    more than most_copies times.

    A null source is a source of its own, after all others.  Null and empty texts have size 0 and
    are taken 0 times.  Repeated rows are separate documents.  Reruns give the same copies.
    Columns other than doc_id, text and source are ignored.
    """
    # A leading digit keeps code-point order and puts null last.
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    sized = tables.materialize(docs.select("doc_id", key.alias("source_key"), word_count(F.col("text")).alias("size")))
    targets = tables.materialize(source_targets(sized, weights, most_copies))
    rates = targets.join(tilts(sized, targets, most_copies), "source_key", "left")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / ROUNDED_TOGETHER))
    rated = sized.join(rates, "source_key").select(
        "source_key", block.alias("block"), "size", "doc_id", "source_size", "target",
        F.when(F.col("size") > 0, F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most_copies)))).otherwise(0.0).alias("rate"))
    schema = StructType([*rated.schema.fields, StructField("copies", LongType())])

    def round_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, owed = None, 0.0
        for batch in batches:
            copies = []
            for *now, size, rate in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 6))):
                if now != group:
                    group, owed = now, 0.0
                owed += rate * size
                n = min(max(round(owed / size), 0), most_copies) if size else 0
                owed -= n * size
                copies.append(n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.int64())], names=[*batch.schema.names, "copies"])

    rounded = (rated.repartition("source_key", "block").sortWithinPartitions("source_key", "block", F.desc("size"), "doc_id")
               .mapInArrow(round_off, schema))
    source = F.when(F.col("source_key") != "1", F.substring("source_key", 2, 2**31 - 1))
    return rounded.select("doc_id", source.alias("source"), "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, repeating, takes of each document."""
    mixed = mix(tables.read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
