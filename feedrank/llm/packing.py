"""Packing tokenized documents into fixed training windows with almost no padding."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import tables
from feedrank.llm.tokens import batch_encoder, default_tokenizer

WINDOW = 1024
END_OF_TEXT = 0
#: Document tails packed together; bounds a task's memory at about this many windows of ids.
BLOCK = 8192
ID_BYTES = 4


def window_combinations(present: np.ndarray, window: int) -> np.ndarray:
    """Rows of two or three lengths (0: none) that fill a window exactly, all of them present.

    present[n] says whether any piece has length n.  Triples take their middle length from a grid
    of sixteenths of the window, which keeps the table near ten rows per length.
    """
    lengths = np.flatnonzero(present)
    found = []
    for middle in (0, *range(window // 16, window, max(window // 16, 1))):
        if middle and not present[middle]:
            continue
        rest = window - middle - lengths
        fits = (rest >= lengths) & (rest < window)
        a, c = lengths[fits], rest[fits]
        good = present[c]
        found.append(np.stack([a[good], np.full(good.sum(), middle), c[good]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the pieces used match the histogram.

    Accelerated projected gradient on ||A x - histogram||^2, with column k of A counting the
    lengths in combination k.
    """
    used = combinations.ravel()
    real = (combinations > 0).astype(float)
    weight = real.ravel()

    def pieces(x):
        return np.bincount(used, np.repeat(x, 3) * weight, minlength=len(histogram))

    # The largest eigenvalue of A'A is at most the largest column sum times the largest row sum of A.
    step = 1.0 / (3 * max(pieces(np.ones(len(combinations))).max(), 1.0))
    x = ahead = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(steps):
        error = pieces(ahead) - histogram
        new = np.maximum(ahead - step * (error[combinations] * real).sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - x)
        x, momentum = new, faster
    return x


def fill_windows(pieces: list[tuple], window: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Windows filled exactly, and the pieces left over (less than one window in all).

    A piece is (length, document, start within its tail).  Combinations from the least-squares
    solution are used first, most repeated first; the rest is packed greedily, largest fit first,
    cutting a piece only where none fits the gap.
    """
    by_length = defaultdict(list)
    for piece in reversed(pieces):
        by_length[piece[0]].append(piece)
    histogram = np.zeros(window + 1)
    for length, same in by_length.items():
        histogram[length] = len(same)
    combinations = window_combinations(histogram > 0, window)
    repeats = repeat_counts(combinations, histogram) if len(combinations) else np.zeros(0)
    windows = []
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 1e-3:
            break
        lengths = [int(n) for n in combinations[k] if n]
        for _ in range(max(1, round(repeats[k]))):
            if any(len(by_length[n]) < lengths.count(n) for n in lengths):
                break
            windows.append([by_length[n].pop() for n in lengths])
    rest = sorted(piece for same in by_length.values() for piece in same)
    current, gap = [], window
    while rest:
        at = bisect_right(rest, gap, key=lambda piece: piece[0]) - 1
        if at >= 0:
            piece = rest.pop(at)
        else:
            length, document, start = rest.pop(0)
            piece = (gap, document, start)
            insort(rest, (length - gap, document, start + gap))
        current.append(piece)
        gap -= piece[0]
        if not gap:
            windows.append(current)
            current, gap = [], window
    return windows, current


class _Rows:
    """Collects output pieces and numbers the sequences of one task."""

    def __init__(self, task: int):
        self.next_sequence = task << 33
        self.tokens = 0
        self.columns = [[] for _ in range(7)]

    def add(self, sequence: list[tuple]) -> None:
        """sequence: (doc_id, start, ids, doc_tokens) of each piece, in order."""
        offset = 0
        for doc_id, start, ids, doc_tokens in sequence:
            length = len(ids) // ID_BYTES
            for column, value in zip(self.columns, (doc_id, start, length, ids, doc_tokens, self.next_sequence, offset)):
                column.append(value)
            offset += length
        self.tokens += offset
        self.next_sequence += 1

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns, self.columns, self.tokens = self.columns, [[] for _ in range(7)], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Every token of every document, in pieces placed into windows of ``window`` tokens.

    Columns: doc_id, start (tokens of the document before the piece), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (tokens before the piece in its sequence).
    A document's ids end with id 0, so a null or empty text is that one id.  Repeated rows are
    packed as often as they come; columns other than doc_id and text are ignored; an empty table
    gives no rows.

    Whole windows of a long document stay sequences of their own.  The tails are packed in blocks
    within the task that read them, so ids are never shuffled; what doesn't fill a window passes
    on to the next block, and only the last sequence of a task can need padding.
    """
    narrow = tables.texts(docs)
    kind = narrow.schema["doc_id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_encoder(tokenizer_file)
        rows = _Rows(TaskContext.get().partitionId())
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        tails: dict[int, tuple] = {}  # by arrival: doc_id, tokens before the tail, ids, the document's tokens
        pieces: list[tuple] = []
        schema, arrived = None, 0

        def sequence(placed):
            out = []
            for length, document, start in placed:
                doc_id, before, ids, total = tails[document]
                out.append((doc_id, before + start, ids[start * ID_BYTES : (start + length) * ID_BYTES], total))
            return out

        for batch in batches:
            schema = schema or pa.schema([("doc_id", batch.schema[0].type), ("start", pa.int64()), ("length", pa.int64()),
                                          ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.each(batch.column(1))):
                ids = found.astype("<u4").tobytes() + end
                total = len(ids) // ID_BYTES
                whole = total // window * window
                for start in range(0, whole, window):
                    rows.add([(doc_id, start, ids[start * ID_BYTES : (start + window) * ID_BYTES], total)])
                if total > whole:
                    tails[arrived] = (doc_id, whole, ids[whole * ID_BYTES :], total)
                    pieces.append((total - whole, arrived, 0))
                    arrived += 1
                if len(pieces) >= block:
                    windows, pieces = fill_windows(pieces, window)
                    for placed in windows:
                        rows.add(sequence(placed))
                    tails = {document: tails[document] for _, document, _ in pieces}
                if rows.tokens >= block * window // 4:
                    yield rows.take(schema)
        if schema:
            windows, last = fill_windows(pieces, window)
            for placed in [*windows, last] if last else windows:
                rows.add(sequence(placed))
            yield rows.take(schema)
        encoder.forget()
        tables.release_memory()

    return narrow.mapInArrow(place, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in windows of 1,024 tokens, with a checksum of its ids."""
    return with_checksums(pack(tables.read(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer()))


def with_checksums(packed: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
