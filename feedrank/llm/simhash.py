"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import tables
from feedrank.llm.components import connected_components, local_components

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Most fingerprints of one candidate group that are compared with each other.
COMPARED_GROUP = 4096
#: Lanes of one 64-bit word in which bits are summed, and the most terms such a lane can hold.
LANE_STRIDE, LANE_TERMS = 16, 65535


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words in lower-cased text (A-Z only); of all words if there are fewer."""
    from xxhash import xxh64_intdigest

    parts = text.encode().lower().split()
    if not parts:
        return []
    joined = b" ".join(parts)
    if len(parts) <= words:
        return [xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(parts) - words + 1].tolist(), ends[words - 1 :].tolist())]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One fingerprint per document: the bits set in over half of its hashes (0 for a document without any).

    hashes holds all documents' hashes end to end.  Sixteen passes each sum four bits of every
    hash at once, in 16-bit lanes.
    """
    result = np.zeros(len(lengths), np.uint64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return result
    runs = -(-lengths[filled] // LANE_TERMS)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    begins = np.repeat(np.cumsum(lengths[filled]) - lengths[filled], runs) + within * LANE_TERMS
    lanes = np.uint64(sum(1 << (LANE_STRIDE * k) for k in range(4)))
    for low in range(LANE_STRIDE):
        sums = np.add.reduceat((hashes >> np.uint64(low)) & lanes, begins)
        for lane in range(4):
            counts = ((sums >> np.uint64(LANE_STRIDE * lane)) & np.uint64(LANE_TERMS)).astype(np.int64)
            most = np.add.reduceat(counts, first_run) * 2 > lengths[filled]
            result[filled] |= most.astype(np.uint64) << np.uint64(low + LANE_STRIDE * lane)
    return result


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (64 bits as a signed long) of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed, lengths = [], []
            for text in batch.column(1):
                found = shingle_hashes(text.as_py(), shingle_words)
                hashed.append(np.array(found, np.uint64))
                lengths.append(len(found))
            prints = majority_bits(np.concatenate([np.zeros(0, np.uint64), *hashed]), np.array(lengths, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])
        tables.release_memory()

    narrow = tables.texts(docs)
    return narrow.mapInArrow(sketch, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints under the same key that differ in at most max_distance bits.

    keys are sorted.  The fingerprints are stored as 64 vertical bit planes.  Shifting the planes
    by k positions sets every fingerprint against the k-th after it, 64 pairs to a machine word,
    and carry-save counters add up the differing bits of all pairs at once.  A word is abandoned
    as soon as all its pairs exceed the distance.
    """
    n = len(keys)
    words = -(-n // BITS) + 1
    planes = np.zeros((BITS, words), np.uint64)
    for bit in range(BITS):
        packed = np.packbits(((prints >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8), bitorder="little")
        planes[bit].view(np.uint8)[: len(packed)] = packed
    digits = max(1, max_distance.bit_length())
    spare = (1 << digits) - 1 - max_distance  # counters start here, so that one bit too many overflows
    shift, left = 1, np.arange(n - 1)
    while len(left := left[left + shift < n]) and len(left := left[keys[left] == keys[left + shift]]):
        at, word = np.unique(left // BITS, return_inverse=True)
        alive = np.zeros(len(at), np.uint64)
        np.bitwise_or.at(alive, word, np.uint64(1) << (left % BITS).astype(np.uint64))
        skip, by = divmod(shift, BITS)
        counters = [np.full(len(at), np.uint64(0xFFFFFFFFFFFFFFFF if spare >> d & 1 else 0)) for d in range(digits)]
        for bit in range(BITS):
            plane = planes[bit]
            other = plane[np.minimum(at + skip, words - 1)] >> np.uint64(by)
            if by:
                other = other | plane[np.minimum(at + skip + 1, words - 1)] << np.uint64(BITS - by)
            carry = plane[at] ^ other
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            alive &= ~carry
            if bit % 8 == 7:
                on = alive != 0
                if not on.all():
                    at, alive, counters = at[on], alive[on], [c[on] for c in counters]
                if not len(at):
                    break
        if len(at):
            bits = np.unpackbits(alive.view(np.uint8), bitorder="little").reshape(-1, BITS)
            row, lane = np.nonzero(bits)
            found = at[row] * BITS + lane
            yield found, found + shift
        shift += 1


def _block_keys(max_distance: int) -> F.Column:
    """Fingerprints within the distance agree on two of its ``max_distance + 2`` blocks: one key per pair of blocks."""
    blocks = max_distance + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << b for b in range(edges[k], edges[k + 1])) for k in range(blocks)]
    keys = []
    for number, (i, j) in enumerate(combinations(range(blocks), 2)):
        mask = int(np.array(masks[i] | masks[j], np.uint64).view(np.int64))
        keys.append(F.struct(F.lit(number).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value")))
    return F.array(*keys)


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect distinct fingerprints exactly as all pairs within max_distance bits would.

    Candidates share two blocks of bits.  Groups of up to COMPARED_GROUP candidates are compared
    bit-sliced.  In larger ones each fingerprint is listed under itself and all fingerprints half
    the distance away: two are within an even distance exactly if such lists meet, so linking a
    list to its smallest member loses nothing and no pairs are formed.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be a positive even number")
    keyed = prints.select("fingerprint", F.explode(_block_keys(max_distance)).alias("key"))
    groups = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = tables.materialize(keyed.join(groups, "key").select("key.*", "fingerprint", "members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*batches, None):
            rows = None if batch is None else np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(3)])
            if rest is not None:
                rows = rest if rows is None else np.concatenate([rest, rows], axis=1)
            if rows is None or not rows.shape[1]:
                continue
            change = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            cut = rows.shape[1] if batch is None else (change[-1] if len(change) else 0)
            rest = rows[:, cut:]
            group = np.zeros(cut, np.int64)
            group[change[change < cut]] = 1
            found = np.zeros((2, 0), np.int64)
            for i, j in close_pairs(np.cumsum(group), rows[2, :cut].view(np.uint64), max_distance):
                found = np.concatenate([found, np.stack([rows[2, i], rows[2, j]])], axis=1)
                if found.shape[1] > 1_000_000:
                    found = local_components(found)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in local_components(found)], ["a", "b"])
        tables.release_memory()

    small = keyed.where(F.col("members") <= COMPARED_GROUP).drop("members")
    compared = small.repartition("blocks", "value").sortWithinPartitions("blocks", "value", "fingerprint").mapInArrow(compare, "a long, b long")
    flips = [0]
    for count in range(1, max_distance // 2 + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(BITS), count)]
    near = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(int(np.array(x, np.uint64).view(np.int64)))) for x in flips]))
    listed = keyed.where(F.col("members") > COMPARED_GROUP).select("fingerprint").distinct().select("fingerprint", near.alias("near"))
    first = listed.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("members")).where("members > 1")
    met = listed.join(first, "near").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()
    return compared.unionByName(met)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (long) and component_id (smallest doc_id linked to it, directly or not) of every row.

    Copies share a fingerprint, so only distinct fingerprints are compared.  Texts without words,
    null ones included, have fingerprint 0 and are linked like any other.  Repeated rows each get
    a row; a null doc_id never names a component unless it has no other member; columns other
    than doc_id and text are ignored.
    """
    printed = tables.materialize(fingerprints(docs, shingle_words))
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("fingerprint"), max_distance))
    members = tables.materialize(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                                 .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(tables.read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
