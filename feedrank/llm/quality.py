"""Quality classifier learned from trusted positives and unlabelled web text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import tables

#: Most trusted positives, and as many unlabelled texts, that a model is fitted on.
TRAINING_ROWS = 8_000
#: One label fold of this many is never learned from.
FOLDS, HELD_OUT_FOLD = 3, 1
ASCII = 128
#: Byte classes whose pairs are counted: controls, space, line break, digits, upper case, lower case, non-ASCII, then other marks by kind.
_CLASSES = np.zeros(256, np.int64)
for _number, _bytes in enumerate((b" ", b"\n", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256)),
                                  b".,;:'\"", b"!?", b"()[]{}<>", b"|/\\", b"#$%&*+=@^_`~-"), start=1):
    _CLASSES[list(_bytes)] = _number
CLASSES = int(_CLASSES.max()) + 1
#: After characters and pairs: length, repeated lines, repeated words, words equal to the one before.
SHAPES = 4
#: A text of this many bytes counts half: its features are drawn halfway to the average text's.
HALF_TRUSTED = 64
#: Standardised features are cut off here, so that no single one decides alone.
FARTHEST = 6.0
FEATURES = ASCII + CLASSES * CLASSES + SHAPES


def features(text: str) -> np.ndarray:
    """How often a text's characters and pairs of neighbouring character classes occur, its length, how much of it repeats.

    The last number isn't a feature but says how far the others can be trusted.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros(FEATURES + 1, np.float32)
    if len(data):
        out[:ASCII] = np.bincount(data, minlength=256)[:ASCII]
        kinds = _CLASSES[data]
        out[ASCII : FEATURES - SHAPES] = np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES * CLASSES)
        out = np.sqrt(out / len(data))
        lines = text.split("\n")
        words = text.split() or [""]
        again = sum(map(eq, words, words[1:])) / len(words)
        out[FEATURES - SHAPES :] = np.log10(len(data) + 1) / 5, 1 - len(set(lines)) / len(lines), 1 - len(set(words)) / len(words), np.sqrt(again), len(data) / (len(data) + HALF_TRUSTED)
    return out


@dataclass
class Model:
    """A linear model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(standardised(x, self.mean, self.scale) @ self.weights + self.bias, -30, 30)))


def standardised(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((x[:, :-1] - mean) / scale, -FARTHEST, FARTHEST) * x[:, -1:]


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-3) -> Model:
    """Minimises the non-negative unbiased risk of telling positives from the negatives hidden in unlabelled rows.

    With logistic losses l+ and l-, the risk is prior * E_p[l+] + max(0, E_u[l-] - prior * E_p[l-]):
    the second term is the loss on negatives, which can't truly be below 0.  Where it is, the step
    goes back up that term instead, which keeps the model from fitting noise.
    """
    both = np.concatenate([positive, unlabelled])
    mean, scale = both[:, :-1].mean(axis=0), both[:, :-1].std(axis=0) + 1e-3
    p, u = standardised(positive, mean, scale), standardised(unlabelled, mean, scale)
    weights = np.zeros(FEATURES + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def towards(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope @ x, slope.sum()) / len(x)

    for step in range(1, steps + 1):
        zp, zu = p @ weights[:-1] + weights[-1], u @ weights[:-1] + weights[-1]
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        on_negatives = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gradient = towards(u, su) - prior * towards(p, sp)
        gradient = -gradient if on_negatives < 0 else gradient + prior * towards(p, sp - 1)
        gradient[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, weights[:-1], float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model of ``labels.quality`` = 1, fitted on at most ``rows`` positives and ``rows`` unlabelled texts.

    Both samples are the rows with the smallest hash of doc_id, so reruns fit the same model.  The
    class prior is the share of positives among all labels that may be learned from.  Held-out
    documents are in neither sample.  Without positives every text scores 0.5.
    """
    usable = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = usable.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    if not prior:
        return Model(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    order = F.xxhash64("doc_id")
    positive = usable.where("quality = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(rows).withColumn("trusted", F.lit(True))
    web = docs.select("doc_id").where(~held_out(F.col("doc_id"))).distinct().orderBy(order, "doc_id").limit(rows).withColumn("trusted", F.lit(False))
    chosen = tables.materialize(positive.unionByName(web))  # at most 2 * rows ids
    kind = F.arrow_udf(_features_of, "array<float>")
    sample = tables.texts(docs).join(F.broadcast(chosen), "doc_id").select("trusted", kind("text").alias("features")).toArrow()
    x = sample["features"].combine_chunks().values.to_numpy().reshape(-1, FEATURES + 1).astype(np.float64)
    trusted = np.array(sample["trusted"].to_pylist(), bool)
    if not trusted.any():
        return Model(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    return fit_positive_unlabelled(x[trusted], x[~trusted], prior)


def _features_of(text: pa.Array) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.float32), *(features(x.as_py() or "") for x in text)])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1) * (FEATURES + 1), pa.int32()), pa.array(values))


def scorer(model: Model) -> Callable[[str | Column], Column]:
    """A column function: the score of a text, from 0 to 1.  A null text scores as an empty one."""

    def score(text: pa.Array) -> pa.Array:
        rows = [features(x.as_py() or "") for x in text]
        return pa.array(model.score(np.stack(rows)) if rows else [], pa.float64())

    return F.arrow_udf(score, "double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, by a model that never saw the labels of held-out ones."""
    docs = tables.read(spark, tables_dir, "documents")
    model = train(docs, tables.read(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
