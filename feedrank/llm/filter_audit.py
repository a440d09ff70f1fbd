"""How filters of a corpus interact: what each would remove at each place of every order they can run in."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import tables

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails filters A to D: short, repetitive, shouting, or holding marks of code and markup."""
    words = F.array_remove(F.split(text, SPACE), "")
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
            text.rlike("[#$%&*|]")]


def bits(failures: Sequence[Column]) -> Column:
    """The failures as one number: bit k is set if the k-th filter fails."""
    return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (bits of A to E), good, toxic and n: documents alike in all of these.

    E fails if a document with a smaller doc_id has the same text.  A null text is an empty one, a
    null source the part named by the empty string.  Repeated rows of one doc_id are separate
    documents, but not copies of each other.  Rows without doc_id come after all others: they are
    copies of any document that has one, and have no labels.  A document is good or toxic if any of
    its labels says so.
    Further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    marked = tables.materialize(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), bits(text_failures(text)).alias("failed"))
                                .groupBy("doc_id", "digest", "part", "failed").agg(F.count("*").alias("n")))
    # The first of each group of copies is found by its own id, so that no group has to meet in one task.
    first = marked.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first"))
    judged = marked.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    label = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    known = judged.join(label, F.col("doc_id") == F.col("labelled"), "left")
    return known.groupBy("part", (F.col("failed") + F.when(F.col("of").isNull(), 1 << 4).otherwise(0)).alias("failed"),
                         F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).agg(F.sum("n").alias("n"))


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each set of n filters (as bits), how many orders lead from no filter to it, and from it to all."""
    reaching, leaving = [0] * (1 << n), [0] * (1 << n)
    reaching[0] = leaving[-1] = 1
    for done in range(1 << n):
        for k in range(n):
            if not done >> k & 1:
                reaching[done | 1 << k] += reaching[done]
    for done in reversed(range(1 << n)):
        for k in range(n):
            if not done >> k & 1:
                leaving[done] += leaving[done | 1 << k]
    assert reaching[-1] == leaving[0] == factorial(n)
    return reaching, leaving


def interactions(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, for each part.

    ``failed`` holds part, failed (bits), good, toxic and n, as ``failed_filters`` gives them.
    Columns: part, filter_order (the filters' letters), step (from 1), and numbers of documents:
    kept, removed, redundant (failing, but removed by an earlier filter), unique_fails (failing no
    other filter), good_lost and toxic_lost (removed here), and shapley: those that the filter
    removes, summed over all orders.

    The sets of filters already run form a lattice; running one more is an edge.  What an edge
    removes depends on nothing else, so it is summed once.  An edge lies on as many orders as lead
    to its start times those that lead on from its end, which gives the Shapley sums; each order's
    steps are read from the same edges.  An empty table gives no rows.
    """
    n = len(filters)
    reaching, leaving = path_counts(n)
    edges = [(done, 1 << k, reaching[done] * leaving[done | 1 << k]) for done in range(1 << n) for k in range(n) if not done >> k & 1]
    lattice = F.array(*[F.struct(*(F.lit(value).alias(name) for name, value in zip(("done", "filter", "orders"), edge))) for edge in edges])
    fails, earlier = F.col("failed").bitwiseAND(F.col("filter")) != 0, F.col("failed").bitwiseAND(F.col("done")) != 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    alike = failed.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))  # at most 2^n * 4 rows a part
    removed = alike.select("*", F.explode(lattice).alias("edge")).select("*", "edge.*").groupBy("part", "done", "filter", "orders").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"), total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(fails & ~earlier & (F.col("good") == 1)).alias("good_lost"), total(fails & ~earlier & (F.col("toxic") == 1)).alias("toxic_lost"))
    removed = tables.materialize(removed)
    shapley = removed.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))

    steps = []
    for order in permutations(range(n)):
        done = 0
        for step, k in enumerate(order, start=1):
            steps.append((done, 1 << k, "".join(filters[j] for j in order), step))
            done |= 1 << k
    placed = failed.sparkSession.createDataFrame(steps, "done int, filter int, filter_order string, step int")  # n * n! rows
    return (removed.join(shapley, ["part", "filter"]).join(F.broadcast(placed), ["done", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters of the documents interact within each source, in all 120 orders."""
    return interactions(failed_filters(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels")))
