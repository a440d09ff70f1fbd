"""Removing passages that an earlier document already holds, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import tables
from feedrank.llm.induced_sort import suffix_array

#: Bytes that must repeat, and the length of the seeds by which equal passages find each other.
PASSAGE, SEED = 50, 12
#: Text per shard; a shard's working set is about 30 times this.
SHARD_BYTES = 4_000_000
#: Text that a task cuts into pieces together, and that it looks for copies in before sending any.
CUT_TOGETHER, COMBINED = 250_000, 16_000_000
#: Places whose seeds or surroundings are hashed together.
AT_ONCE = 250_000
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_RADIX = 0x5851F42D4C957F2D


def _seed_hashes(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """32-bit hashes of seeds given as their first eight bytes and last four."""
    x = low * _MIX ^ (high + np.uint64(1)) * _MIX2
    return (x ^ x >> np.uint64(29)) * _MIX >> np.uint64(32)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Pieces:
    """Cuts texts into pieces: runs of passages (by first byte) whose smallest seed hash is the same.

    Equal passages have the same smallest seed, wherever they stand, so sending each piece to the
    shard of its seed brings all equal passages together.  A piece's text overlaps its
    neighbours', which makes the pieces about three and a half times the text.
    """

    def __init__(self):
        self.forth, self.back = _powers(1, _RADIX), _powers(1, pow(_RADIX, -1, 1 << 64))

    def cut(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Columns: first byte, length, place of the seed, its hash, and a hash of the piece's text.

        The place is -1 where no single seed lies in all of the piece's passages.

        ends: where each text in ``text`` ends; none is shorter than a passage.
        """
        wide = text.astype(np.uint64)
        two = wide[:-1] | wide[1:] << np.uint64(8)
        four = two[:-2] | two[2:] << np.uint64(16)
        eight = four[:-4] | four[4:] << np.uint64(32)
        n = len(text) - SEED + 1
        least = _seed_hashes(eight[:n], four[8 : 8 + n]) << np.uint64(32) | np.arange(n, dtype=np.uint64)
        span, width = PASSAGE - SEED + 1, 1
        while width * 2 <= span:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < span:
            least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        hashes = least >> np.uint64(32)
        valid = np.ones(len(least) + 1, bool)
        for k in range(1, PASSAGE):  # passages that would run into the next text
            valid[ends[:-1] - k] = False
        valid[-1] = False
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) | ~np.concatenate([[False], valid[:-2]])
        first = np.flatnonzero(new & valid[:-1])
        stops = np.flatnonzero(np.append(new, True) | ~valid)
        last = stops[np.searchsorted(stops, first + 1)]
        if len(text) >= len(self.forth):
            self.forth = _powers(2 * len(text), _RADIX)
            self.back = _powers(2 * len(text), pow(_RADIX, -1, 1 << 64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((wide + np.uint64(1)) * self.forth[: len(text)], dtype=np.uint64)])
        stop = last + PASSAGE - 1
        print_ = (sums[stop] - sums[first]) * self.back[first]
        place = np.where(least[first] == least[last - 1], (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64) - first, -1)
        return np.stack([first, stop - first, place, hashes[first].astype(np.int64), print_.view(np.int64)])


def gather(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``text``, end to end."""
    ends = np.cumsum(lengths)
    return text[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


def copies(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, prints: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each piece, the position of the equal piece with the smallest owner (itself if there is none smaller)."""
    order = np.lexsort((owners, lengths, prints))
    new = np.concatenate([[True], (prints[order][1:] != prints[order][:-1]) | (lengths[order][1:] != lengths[order][:-1])])[: len(order)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.arange(len(order))
    found[order] = first
    other = np.flatnonzero(owners[found] != owners)
    # Equal hashes are only a hint; the texts decide.
    same = np.ones(len(other), bool)
    for part in np.array_split(np.arange(len(other)), len(other) // 20_000 + 1):
        if len(part):
            a, size = other[part], lengths[other[part]]
            differ = gather(text, starts[a], size) != gather(text, starts[found[a]], size)
            same[part] = ~np.logical_or.reduceat(differ, np.cumsum(size) - size)
    result = np.arange(len(order))
    result[other[same]] = found[other[same]]
    return result


def _word(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    out = text[at].astype(np.uint64)
    for k in range(1, 8):
        out |= text[at + k].astype(np.uint64) << np.uint64(8 * k)
    return out


def _mixed(text: np.ndarray, begin: np.ndarray, size: int | np.ndarray, places: int) -> np.ndarray:
    """Hashes of ``size`` bytes from each place on, read as ``places`` words that cover them."""
    out = np.zeros(len(begin), np.uint64)
    for part in range(places):
        out = (out ^ _word(text, begin + (size - 8) * part // max(places - 1, 1))) * _MIX
        out ^= out >> np.uint64(31)
    return out


def _seed_places(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of each piece's smallest seed: the piece, and the place in it."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.cumsum(lengths - SEED + 1)
    begins = ends - (lengths - SEED + 1)
    hashes = np.empty(ends[-1], np.uint32)
    for low in range(0, len(hashes), AT_ONCE):
        k = np.arange(low, min(low + AT_ONCE, len(hashes)))
        piece = np.searchsorted(ends, k, side="right")
        at = starts[piece] + k - begins[piece]
        hashes[k] = _seed_hashes(_word(text, at), _word(text, at + SEED - 8) >> np.uint64(32))
    found = np.flatnonzero(hashes == np.repeat(np.minimum.reduceat(hashes, begins), lengths - SEED + 1))
    piece = np.searchsorted(ends, found, side="right")
    return piece, found - begins[piece]


def may_overlap(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seeds: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether each piece can share a passage with a piece of another owner.

    A passage holds its seed and 38 more bytes, so at least the 19 bytes before the seed or the 19
    after it.  One of these must then be alike in both pieces.  Where a piece holds its seed several
    times, each place counts, as the other piece may hold only one of them.
    """
    side = (PASSAGE - SEED) // 2
    single, several = np.flatnonzero(seeds >= 0), np.flatnonzero(seeds < 0)
    piece, place = _seed_places(text, starts[several], lengths[several])
    piece, place = np.concatenate([single, several[piece]]), np.concatenate([seeds[single], place])
    possible = np.zeros(len(seeds), bool)
    for before in (0, side):
        on = np.flatnonzero((place >= before) & (place - before + side + SEED <= lengths[piece]))
        if len(on):
            key = np.concatenate([_mixed(text, starts[piece[x]] + place[x] - before, side + SEED, 4) for x in np.split(on, range(AT_ONCE, len(on), AT_ONCE))])
            # In a long repetition nearly all places look alike; one of them is enough.
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (piece[on[1:]] != piece[on[:-1]])])
            on, key = piece[on[new]], key[new]
            order = np.argsort(key)
            begins = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
            owner = owners[on][order]
            shared = np.minimum.reduceat(owner, begins) < np.maximum.reduceat(owner, begins)
            possible[on[order][np.repeat(shared, np.diff(np.append(begins, len(on))))]] = True
    return possible


def covered_pieces(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seeds: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Runs of bytes of one shard's pieces that an earlier owner has too: rows of piece, first byte, end.

    Pieces equal to an earlier owner's are covered whole.  The others that may overlap are
    suffix-sorted; suffixes alike in a whole passage are then neighbours, and each passage is
    covered if one of them has an earlier owner.
    """
    shared = np.flatnonzero(may_overlap(text, starts, lengths, seeds, owners))
    if not len(shared):
        return np.zeros((3, 0), np.int64)
    # Four words are enough to tell most texts apart; copies() compares the rest.
    prints = _mixed(text, starts[shared], lengths[shared], 4).view(np.int64)
    first = shared[copies(text, starts[shared], lengths[shared], prints, owners[shared])]
    whole = shared[first != shared]
    left = shared[first == shared]
    left = left[may_overlap(text, starts[left], lengths[left], seeds[left], owners[left])]
    result = [np.stack([whole, np.zeros(len(whole), np.int64), lengths[whole]])]
    if len(left):
        size = lengths[left]
        ends = np.cumsum(size)
        joined = gather(text, starts[left], size)
        order, alike = suffix_array(joined, PASSAGE)
        piece = np.repeat(np.arange(len(left)), size)[order]
        fits = order + PASSAGE <= ends[piece]
        owner = np.where(fits, owners[left][piece], np.iinfo(np.int64).max)
        begins = np.flatnonzero(np.concatenate([[True], alike[1:] < PASSAGE]))
        earliest = np.repeat(np.minimum.reduceat(owner, begins), np.diff(np.append(begins, len(order))))
        covered = np.zeros(len(joined) + 1, bool)
        covered[order[fits & (earliest < owner)]] = True
        # No run goes on into the next piece, as a piece's last bytes begin no passage.
        edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0))
        run, stop = edges[::2], edges[1::2]
        piece = np.searchsorted(ends, run, side="right")
        begin = ends[piece] - size[piece]
        result.append(np.stack([left[piece], run - begin, stop - begin + PASSAGE - 1]))
    return np.concatenate(result, axis=1)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans (begin, end in bytes; unordered, overlapping) that a smaller doc_id holds as well.

    Every 50-byte passage counts, whatever it overlaps.  Texts are cut where the passages'
    smallest seeds change, and the pieces are sent, compressed, to the shard of their seed.
    Copies of a piece within a task are settled there, so that a passage in a third of all
    documents reaches its shard once per task.
    """
    known = tables.texts(docs).where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= PASSAGE)).select("doc_id", F.encode("text", "UTF-8").alias("text"))
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1

    def pack(cutter: _Pieces, ids: np.ndarray, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        text = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(x) for x in texts])
        pieces, done = [], 0
        while done < len(ends):
            begin = ends[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(ends, begin + CUT_TOGETHER, side="right")))
            cut = cutter.cut(text[begin : ends[upto - 1]], ends[done:upto] - begin)
            cut[0] += begin
            pieces.append(cut)
            done = upto
        start, length, seed, value, prints = np.concatenate(pieces, axis=1)
        del pieces
        document = np.searchsorted(ends, start, side="right")
        owner = ids[document]
        within = start - np.concatenate([[0], ends[:-1]])[document]
        first = copies(text, start, length, prints, owner)
        settled = np.flatnonzero(first != np.arange(len(first)))
        if len(settled):
            # Pieces follow each other in a text, so a copied text becomes a single span.
            a, b, d = within[settled], (within + length)[settled], document[settled]
            new = np.concatenate([[True], (d[1:] != d[:-1]) | (a[1:] > b[:-1])])
            last = np.append(np.flatnonzero(new)[1:] - 1, len(a) - 1)
            yield _rows(np.full(new.sum(), -1), ids[d[new]], a[new], b[last], [None] * int(new.sum()))
        rest = np.flatnonzero(first == np.arange(len(first)))
        shard = (value[rest] * 2654435761 & 0xFFFFFFFF) % shards
        rest = rest[np.argsort(shard, kind="stable")]
        counts = np.bincount(shard, minlength=shards)
        packer = zstandard.ZstdCompressor(level=6)
        numbers, packed = np.flatnonzero(counts), []
        for part in np.split(rest, np.cumsum(counts[numbers])[:-1]):
            part = np.sort(part)
            # Half of all pieces end with their seed's last passage, so what follows the seed packs better than the length.
            columns = (np.diff(owner[part], prepend=0), np.diff(within[part], prepend=0), length[part] - seed[part], seed[part])
            packed.append(packer.compress(np.array([len(part)]).tobytes() + b"".join(c.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns) + gather(text, start[part], length[part]).tobytes()))
        none = np.zeros(len(numbers), np.int64)
        yield _rows(numbers, none, none, none, packed)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _Pieces()
        for ids, texts in _together(batches, COMBINED):
            yield from pack(cutter, ids, texts)
            tables.release_memory()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = -1, []
        for batch in batches:
            shard = batch.column(0).to_numpy()
            settled = pa.array(shard < 0)
            if settled.true_count:
                yield batch.select(["doc_id", "begin", "end"]).filter(settled)
            for number, packed in zip(shard.tolist(), batch.column(4)):
                if number >= 0:
                    if number != current and held:
                        yield _search(held)
                        held = []
                        tables.release_memory()
                    current = number
                    held.append(packed.as_py())
        if held:
            yield _search(held)
        tables.release_memory()

    schema = "shard long, doc_id long, begin long, end long, pieces binary"
    pieces = known.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, schema)
    # Spans that are settled already have no shard; they are spread by document.
    to = F.when(F.col("shard") < 0, F.col("doc_id")).otherwise(F.col("shard"))
    found = pieces.repartition(int(shards // 4 + 1), to).sortWithinPartitions("shard").mapInArrow(find, "doc_id long, begin long, end long")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def _together(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts in groups of about ``size`` bytes."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(number)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= size:
                yield np.array(ids), texts
                ids, texts, held = [], [], 0
    if ids:
        yield np.array(ids), texts


def _rows(shard, doc_id, begin, end, pieces) -> pa.RecordBatch:
    numbers = [pa.array(np.asarray(x, np.int64)) for x in (shard, doc_id, begin, end)]
    return pa.RecordBatch.from_arrays([*numbers, pa.array(pieces, pa.binary())], ["shard", "doc_id", "begin", "end", "pieces"])


def _search(packed: list[bytes]) -> pa.RecordBatch:
    """Unpacks a shard's pieces and finds the covered bytes."""
    columns, texts = [], []
    for data in map(zstandard.ZstdDecompressor().decompress, packed):
        n = int(np.frombuffer(data, np.int64, 1)[0])
        numbers = np.frombuffer(data, np.uint8, 32 * n, 8).reshape(4, 8, n).transpose(0, 2, 1)
        owner, within, after, seed = np.ascontiguousarray(numbers).view(np.int64)[..., 0]
        columns.append(np.stack([np.cumsum(owner), np.cumsum(within), after + seed, seed]))
        texts.append(np.frombuffer(data, np.uint8, offset=8 + 32 * n))
    owner, within, length, seed = np.concatenate(columns, axis=1)
    text = np.concatenate(texts)
    start = np.cumsum(length) - length
    piece, begin, end = covered_pieces(text, start, length, seed, owner)
    return pa.RecordBatch.from_arrays([pa.array(owner[piece]), pa.array(within[piece] + begin), pa.array(within[piece] + end)], ["doc_id", "begin", "end"])


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for x, found in zip(text, spans):
        data, out, at, n = (x.as_py() or "").encode(), [], 0, 0
        for begin, end in sorted((s["begin"], s["end"]) for s in found.as_py() or ()):
            if begin > at or not n:
                out.append(data[at:begin])
                n += 1
            at = max(at, end)
        out.append(data[at:])
        kept.append(b"".join(out))
        removed.append(len(data) - len(kept[-1]))
        runs.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with one more column, ``cut``: kept (the remaining bytes), n_removed and n_spans (runs removed).

    It takes the place of an earlier column of that name.

    A byte goes if a passage of 50 bytes that covers it also begins in a document with a smaller
    doc_id.  All passages are judged on the texts as they came.  Null texts are empty.  A row
    without doc_id keeps its text and takes nothing from others.  Repeated rows are cut alike, as
    neither has the smaller doc_id; a doc_id must not stand for different texts.
    """
    spans = repeated_spans(docs).select(F.col("doc_id").alias("_spans_of"), F.col("spans").alias("_spans")).hint("shuffle_hash")
    joined = docs.join(spans, docs["doc_id"] == F.col("_spans_of"), "left")
    cut = F.arrow_udf(_cut, "struct<kept binary, n_removed long, n_spans long>")
    return joined.select(*[docs[column] for column in docs.columns if column != "cut"], cut(docs["text"], spans["_spans"]).alias("cut"))


def whole_characters(kept: str) -> Column:
    """The remaining bytes as text, without characters of which only a part is left."""
    return F.arrow_udf(lambda data: pa.array([(x.as_py() or b"").decode(errors="ignore") for x in data], pa.string()), "string")(kept)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of smaller doc_ids, as sizes and a digest."""
    docs = tables.texts(tables.read(spark, tables_dir, "documents"))
    return remove_repeats(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
