"""Approximate nearest neighbours by cosine, with an adaptive scan of the dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm import tables

SEED = 7
#: Vectors per list aimed at, the most lists (their centres go to every task), and training vectors per list.
LIST_SIZE, MOST_LISTS, TRAINED_PER_LIST = 256, 4096, 64
#: Share of true neighbours that the probed lists should hold, and the sampled queries that the number of probes is set by.
COVERED, CALIBRATED_ON = 0.96, 512
#: Dimensions added to the partial distances at a time.
STEP = 16
#: How sure the test must be before a candidate is dropped; larger drops fewer (2.1 loses well under one in a thousand).
CAUTION = 2.1
#: Vectors and queries of one list that are searched together; larger lists are split.
VECTORS_TOGETHER, QUERIES_TOGETHER = 8192, 1024
#: Likenesses held at a time while the centres are fitted (16 MB of doubles).
LIKENESSES = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: components all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def slices(rows: int, width: int) -> Iterator[slice]:
    """Consecutive slices of ``rows`` rows that hold about LIKENESSES values when each row has ``width``."""
    step = max(1, LIKENESSES // max(1, width))
    return (slice(at, at + step) for at in range(0, rows, step))


def nearest_centre(vectors: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """The centre each vector is most alike; memory doesn't grow with vectors times centres."""
    found = [(vectors[part] @ middle.T).argmax(axis=1) for part in slices(len(vectors), len(middle))]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Directions of ``lists`` clusters of unit vectors (spherical k-means); empty clusters keep their old centre."""
    found = sample[np.random.default_rng(SEED).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = nearest_centre(sample, found)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), found)
    return found


def probes_needed(sample: np.ndarray, middle: np.ndarray, k: int) -> int:
    """How many of the nearest lists hold a share COVERED of the k nearest neighbours, by brute force within the sample."""
    queries, filed, places = sample[:CALIBRATED_ON], nearest_centre(sample, middle), []
    for part in slices(len(queries), len(sample)):
        own = np.arange(len(queries))[part]
        likeness = queries[part] @ sample.T
        likeness[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-likeness, min(k, len(sample)) - 1, axis=1)[:, :k]
        place = np.argsort(np.argsort(-(queries[part] @ middle.T), axis=1), axis=1)
        places.append(np.take_along_axis(place, filed[near], axis=1))
    return int(np.quantile(np.concatenate(places), COVERED)) + 1


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation: afterwards any few dimensions hold a fair share of a distance."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def scan(columns: np.ndarray, query: np.ndarray, farthest: float, keep: int) -> np.ndarray:
    """Positions of candidates that may be among the ``keep`` nearest and nearer than ``farthest`` (squared).

    columns holds the rotated unit vectors by dimension.  After each step of dimensions, a
    candidate's whole distance is estimated from the part seen; it is dropped once a test rejects
    that the whole could still be near enough.
    """
    dimensions, n = columns.shape
    first = min(n, 8 * keep)
    if first > keep and not np.isfinite(farthest):
        start = ((columns[:, :first] - query[:, None]) ** 2).sum(axis=0)
        farthest = np.partition(start, keep - 1)[keep - 1]
    left, partial = None, 0.0
    for seen in range(0, dimensions, STEP):
        upto = min(seen + STEP, dimensions)
        block = columns[seen:upto] if left is None else columns[seen:upto, left]
        partial = partial + ((block - query[seen:upto, None]) ** 2).sum(axis=0)
        slack = (1 + CAUTION / np.sqrt(upto)) ** 2 if upto < dimensions else 1 + 1e-6
        near = np.flatnonzero(partial * (dimensions / upto) <= farthest * slack + 1e-9)
        left, partial = near if left is None else left[near], partial[near]
    return left


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the k nearest vectors found for each query.

    vectors and queries have vec_id and embedding.  Every vector is filed under its nearest of
    about n / 256 centres, which are fitted on a bounded sample; a query searches as many of the
    nearest lists as the sample shows to be needed, and more where these hold fewer than k candidates.  Scores are computed in
    double precision on the original vectors; ties go to the smaller vec_id.

    A query's own vec_id is never a candidate.  Null, zero and non-finite vectors, and those whose
    length isn't the most common one, take no part.  Repeated queries count once; repeated
    vectors are separate candidates.  Other columns are ignored.
    """
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    lengths = sound.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    dimensions, total = (lengths["length"], lengths["count"]) if lengths else (1, 0)
    sound = sound.where(F.size("embedding") == dimensions)
    lists = int(min(MOST_LISTS, max(1, total // LIST_SIZE)))
    fitted = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(lists * TRAINED_PER_LIST if lists > 1 else 1).select("embedding").toArrow()
    sample = np.concatenate([unit(_matrix(chunk, dimensions)) for chunk in fitted["embedding"].chunks if len(chunk)]) if total else np.zeros((0, dimensions))
    del fitted
    middle = centres(sample, lists) if lists > 1 else np.ones((1, dimensions))
    probes = probes_needed(sample, middle, k) if lists > 1 else 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = nearest_centre(unit(_matrix(batch.column(1), dimensions)), middle)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], names=["vec_id", "embedding", "list"])

    filed = tables.materialize(sound.mapInArrow(file, "vec_id long, embedding array<double>, list int"))
    sizes = np.zeros(lists, np.int64)
    for row in filed.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[row["list"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-(unit(_matrix(batch.column(1), dimensions)) @ middle.T), axis=1, kind="stable")
            enough = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
            searched = (enough | (np.arange(lists) < probes)) & (sizes[order] > 0)
            row, place = np.nonzero(searched)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(order[row, place], pa.int32())], names=["vec_id", "embedding", "list"])

    asked = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") == dimensions))
    asked = tables.materialize(asked.dropDuplicates(["vec_id"]).mapInArrow(probe, "vec_id long, embedding array<double>, list int"))
    # A list with many vectors or queries is searched as a grid of parts: each part of its vectors meets each part of its queries.
    parts = filed.groupBy("list").count().select("list", F.ceil(F.col("count") / VECTORS_TOGETHER).cast("int").alias("v")).join(
        asked.groupBy("list").count().select("list", F.ceil(F.col("count") / QUERIES_TOGETHER).cast("int").alias("q")), "list")
    parts = F.broadcast(tables.materialize(parts))  # at most MOST_LISTS rows
    one = {"v": F.pmod(F.xxhash64("vec_id"), F.col("v")).cast("int"), "q": F.pmod(F.xxhash64("vec_id"), F.col("q")).cast("int")}
    every = {x: F.explode(F.sequence(F.lit(0), F.col(x) - 1)) for x in ("v", "q")}
    here = filed.join(parts, "list").withColumn("vp", one["v"]).withColumn("qp", every["q"]).select("list", "vp", "qp", "vec_id", "embedding")
    there = asked.join(parts, "list").withColumn("qp", one["q"]).withColumn("vp", every["v"]).select("list", "vp", "qp", "vec_id", "embedding")

    def search(candidates: pa.Table, questions: pa.Table) -> pa.Table:
        out = []
        if candidates.num_rows and questions.num_rows:
            turn = rotation(dimensions)
            ids = candidates["vec_id"].to_numpy()
            original = _matrix(candidates["embedding"].combine_chunks(), dimensions)
            scaled = unit(original)
            columns = np.ascontiguousarray((scaled @ turn).T)
            for own, query in zip(questions["vec_id"].to_pylist(), unit(_matrix(questions["embedding"].combine_chunks(), dimensions))):
                found = scan(columns, query @ turn, np.inf, k + 1)
                found = found[ids[found] != own]
                scores = (scaled[found] * query).sum(axis=1)
                best = np.lexsort((ids[found], -scores))[:k]
                out += zip([own] * len(best), ids[found[best]].tolist(), scores[best].tolist())
        return pa.table({"query_id": pa.array([x[0] for x in out], pa.int64()), "vec_id": pa.array([x[1] for x in out], pa.int64()), "score": pa.array([x[2] for x in out], pa.float64())})

    keys = ["list", "vp", "qp"]
    found = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = tables.read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
