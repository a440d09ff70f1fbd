"""Packing whole documents: fewest bins on small cases, every token once, made-up rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedrank.llm.best_fit_packing import pack_whole, whole_document_sequences
from feedrank.llm.bin_completion import best_fit, fewest_bins, lower_bound
from feedrank.llm.tokens import BatchEncoder, default_tokenizer

PARTS = [" ", "  ", "\n", "\n\n", "\t", "a", "the", "ing", "'s", "1", "23", ".", "!?", "é", "　", "\xa0", "\x85", "中", "<|endoftext|>", "\x1c", "\v", "\r\n", "Ωm", "́"]


def fewest_by_trying(pieces: list[int], size: int) -> int:
    best = len(pieces)

    def place(k: int, gaps: list[int]) -> None:
        nonlocal best
        if len(gaps) >= best:
            return
        if k == len(pieces):
            best = len(gaps)
            return
        for gap in {g for g in gaps if g >= pieces[k]}:
            rest = gaps.copy()
            rest.remove(gap)
            place(k + 1, [*rest, gap - pieces[k]])
        place(k + 1, [*gaps, size - pieces[k]])

    pieces = sorted(pieces, reverse=True)
    place(0, [])
    return best


def check_filled(packing, counts, size):
    used = Counter()
    for repeats, filling in packing:
        assert repeats > 0 and sum(length * copies for length, copies in filling) <= size
        for length, copies in filling:
            used[length] += repeats * copies
    assert used == Counter(counts)


def test_small_packings_need_no_bin_too_many():
    draw, improved = random.Random(5), 0
    for _ in range(1500):
        size = draw.choice([10, 20, 50, 100])
        pieces = [draw.randint(draw.choice([1, size // 5]), draw.choice([size, size // 2])) for _ in range(draw.randrange(11))]
        counts = Counter(pieces)
        packing, least = fewest_bins(counts, size), fewest_by_trying(pieces, size)
        check_filled(packing, counts, size)
        assert lower_bound(counts, size) <= least == sum(repeats for repeats, _ in packing)
        improved += sum(repeats for repeats, _ in best_fit(counts, size)) > least
    assert improved  # the search does more than its first solution


def test_a_billion_pieces_are_packed_by_their_lengths():
    draw = random.Random(1)
    counts = {length: draw.randint(1, 10**7) for length in range(1, 301)}
    packing = fewest_bins(counts, 1024)
    check_filled(packing, counts, 1024)
    assert sum(repeats for repeats, _ in packing) < 1.0001 * lower_bound(counts, 1024)


def test_batches_of_texts_get_the_ids_of_the_library():
    library, encoder, draw = Tokenizer.from_file(default_tokenizer()), BatchEncoder(default_tokenizer(), most=500), random.Random(2)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(3000)]
    array = pa.array(texts).slice(3)
    for most_bytes in (1, 1000, 1 << 20):
        for text, ids in zip(texts[3:], encoder.each(array, most_bytes), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert not list(encoder.each(pa.array([], pa.string())))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null, empty, longer than a window, exactly one window, repeated, without id."""
    words = "river stone quiet lamp orbit maple".split()
    draw = random.Random(3)
    texts = [None, "", "one", *(" ".join(draw.choices(words, k=n)) for n in (63, 64, 65, 500, *range(1, 40)))]
    made = [(k, text, "x") for k, text in enumerate(texts)]
    return [*made, made[5], made[5], (None, "no id", None)]


def expected(rows, window, end):
    library, found = Tokenizer.from_file(default_tokenizer()), Counter()
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end]
        cuts = [0, *range(len(ids) % window or window, len(ids) + 1, window)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            found[doc_id, piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())] += 1
    return found


def check_sequences(packed, window):
    """packed: (sequence_id, offset, length); nothing overlaps, and nothing lies between."""
    ends = {}
    for sequence, offset, length in sorted(packed):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
        assert ends[sequence] <= window
    return len(ends)


def test_each_token_lies_in_one_piece_and_only_long_documents_are_cut(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    packed = pack_whole(docs, default_tokenizer(), window=64, end=2).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in packed) == expected(rows, 64, 2)
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in packed)
    used = check_sequences([(r.sequence_id, r.offset, r.length) for r in packed], 64)
    assert used == sum(repeats for repeats, _ in fewest_bins(Counter(r.length for r in packed), 64))


def test_no_documents_need_no_sequences(spark):
    assert pack_whole(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_all_documents_of_a_folder(spark, sf001):
    packed = whole_document_sequences(spark, sf001)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    found = packed.collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected(docs, 1024, 2)
    check_sequences([(r.sequence_id, r.offset, r.length) for r in found], 1024)
