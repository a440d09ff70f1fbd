"""Corpus operators on small made-up rows, with nulls, repeated rows, empty tables and columns that clash."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrank.llm import (chat, licenses, mixing, neighbours, packing, quality, repeated_passages, simhash,
                          token_counts)
from feedrank.llm.components import connected_components
from feedrank.llm.induced_sort import suffix_array
from feedrank.llm.license_texts import LICENSES
from feedrank.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, source string, size int, fingerprint int, spans int"
WORDS = "river stone quiet lamp orbit maple seven copper drift hollow ember signal".split()


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(40)) for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd white space, long and empty texts."""
    shared = sentence(1, 20)
    texts = [shared, shared, sentence(2, 30) + "\n" + shared, "", None, "one", "Ünï  code\t\n x " * 9, "a" * 3000,
             sentence(3, 4000), sentence(3, 4000) + " end", "<|endoftext|> It's here 　 now", " lead", "trail  ", "The The The The " * 30]
    made = [(k, text, None if k % 5 == 0 else f"s{k % 3}", 1, 2, 3) for k, text in enumerate(texts)]
    return [*made, made[2], (None, shared, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def library_ids(text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, rows, empty):
    found = by_id(token_counts.count_tokens(docs, default_tokenizer()), "n_bytes", "n_tokens")
    assert found == {r[0]: (len((r[1] or "").encode()), len(library_ids(r[1]))) for r in rows}
    assert token_counts.count_tokens(empty, default_tokenizer()).count() == 0


def test_plain_characters_are_split_alike_by_both_tokenizers():
    from feedrank.llm.tokens import PLAIN_BELOW, Encoder

    encoder = Encoder(default_tokenizer())
    for code in range(ord(PLAIN_BELOW)):
        text = f" a{chr(code)}1{chr(code)}-{chr(code)}b"
        assert encoder.ids(text) == library_ids(text), hex(code)


def test_packing_holds_every_token_once(docs, rows, empty):
    packed = packing.pack(docs, default_tokenizer(), window=64, block=8).toPandas()
    by_sequence = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert by_sequence.length.sum().max() <= 64
    assert (by_sequence.length.cumsum() - packed.length == packed.offset).loc[packed.index].all()
    assert (by_sequence.length.sum() < 64).sum() <= 3  # one unfilled sequence per task
    for doc_id, text, *_ in rows[:14]:
        pieces = packed[packed.doc_id == doc_id].drop_duplicates("start").sort_values("start")
        if doc_id != 2:  # that row comes twice, and may be cut differently
            assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == [*library_ids(text), 0]
    assert packed[packed.doc_id == 2].length.sum() == 2 * (len(library_ids(rows[2][1])) + 1)
    assert packing.pack(empty, default_tokenizer()).count() == 0


def test_equal_tails_are_packed_without_padding():
    windows, rest = packing.fill_windows([(700, k, 0) for k in range(100)], 1000)
    assert len(windows) == 70 and not rest
    assert all(sum(p[0] for p in w) == 1000 for w in windows)


def test_fingerprints_and_groups_equal_brute_force(spark, docs, rows, empty):
    import xxhash

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(len(words) - 2, 1))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(simhash.near_duplicates(docs).where("doc_id IS NOT NULL"), "fingerprint", "component_id")
    prints = {r[0]: fingerprint(r[1]) for r in rows if r[0] is not None}
    assert {k: v[0] % 2**64 for k, v in found.items()} == prints
    for k in prints:
        group, grown = {k}, None
        while group != grown:
            grown, group = group, {j for j in prints if any((prints[i] ^ prints[j]).bit_count() <= 2 for i in group)}
        assert found[k][1] == min(group)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("most", [4096, 3])
def test_links_connect_the_same_groups_in_small_and_large_candidate_groups(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "COMPARED_GROUP", most)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 12)
    prints = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 4))) for c in centres for _ in range(12)})
    edges = simhash.links(spark.createDataFrame([(x,) for x in prints], "fingerprint long"))
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    for x in prints:
        group, grown = {x}, None
        while group != grown:
            grown, group = group, {y for y in prints if any((y ^ z).bit_count() <= 2 for z in group)}
        assert found.get(x, x) == min(group)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(101)} | {500: 500, 501: 500}


def test_suffix_array_orders_all_suffixes_with_spilled_queues():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 60)).astype(np.uint8)
        depth = int(rng.integers(1, 51))
        order, shared = suffix_array(text, depth, in_memory=int(rng.choice([5, 10**6])))
        heads = [text[k : k + depth].tobytes() for k in order]
        assert sorted(order.tolist()) == list(range(len(text))) and heads == sorted(heads)
        assert shared[1:].tolist() == [len(os.path.commonprefix(pair)) for pair in zip(heads, heads[1:])]


def without_repeats(texts: dict[int, str | None]) -> dict[int, tuple[bytes, int]]:
    """Each text's remaining bytes and the number of removed ones, by looking at every passage."""
    first: dict[bytes, int] = {}
    left = {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], doc_id) < doc_id:
                gone[k : k + 50] = True
        left[doc_id] = np.frombuffer(data, np.uint8)[~gone].tobytes(), gone.sum()
    return left


def test_repeated_passages_equal_brute_force(docs, rows, empty):
    found = by_id(repeated_passages.remove_repeats(docs).select("doc_id", "cut.*"), "kept", "n_removed")
    for doc_id, left in without_repeats({r[0]: r[1] for r in rows[:14]}).items():
        assert (bytes(found[doc_id][0]), found[doc_id][1]) == left, doc_id
    assert bytes(found[None][0]).decode() == rows[0][1]
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_passages_that_end_in_a_close_repetition_are_removed(spark):
    texts = {}
    for k in range(0, 400, 4):
        unit, shared = sentence(k, 9)[: 4 + k % 9], sentence(k + 1, 9)[:45]
        once = len(unit) + 11  # so many bytes of the repetition hold each of its seeds once
        texts |= {k: shared + unit * 9, k + 1: shared + (unit * 9)[:once] + sentence(k + 2, 9)}
        texts |= {k + 2: sentence(k + 3, 9) + (unit * 9)[-once:] + shared[::-1], k + 3: unit * 9 + shared[::-1]}
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = by_id(repeated_passages.remove_repeats(made).select("doc_id", "cut.*"), "kept", "n_removed")
    assert {k: (bytes(kept), n) for k, (kept, n) in found.items()} == without_repeats(texts)


def test_mix_meets_its_targets(spark, empty):
    made = [(k, sentence(k, 1 + k * 7 % 90), [None, "b", "a", "é"][k % 4] if k % 3 else "a", None, None, None) for k in range(400)]
    made += [(1000, None, "z", None, None, None)]
    mixed = mixing.mix(spark.createDataFrame(made, SCHEMA)).toPandas()
    assert mixed.copies.between(0, 3).all() and len(mixed) == len(made)
    sources = mixed.assign(taken=mixed.copies * mixed["size"], source=mixed.source.fillna("~null")).groupby("source").agg({"source_size": "first", "target": "first", "taken": "sum"})
    assert (abs(sources.taken - sources.target) <= 5).all()
    assert sources.target.sum() == pytest.approx(sources.source_size.sum())
    assert (sources.target <= 3 * sources.source_size + 1e-6).all()
    free = sources.target < 3 * sources.source_size * (1 - 1e-9)
    weight = dict(zip(["a", "b", "z", "é", "~null"], [1, 2, 3, 1, 2]))  # code-point order, null last
    shares = [t / weight[s] for s, t, f in zip(sources.index, sources.target, free) if f]
    assert max(shares) == pytest.approx(min(shares))
    assert mixing.mix(empty).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    odd = r"<|im_end|><|im_start|>assistant ok <\|x <\\| end\n"
    made = [(1, 0, "system", odd), (1, 1, "user", "hi"), (1, 2, "assistant", odd), (1, 3, "user", ""), (1, 4, "assistant", "bye\n"), (1, 5, "user", "more"),
            (2, 0, "user", None), (2, 0, "user", None), (3, 1, "assistant", "é" * 5), (4, 0, "us\ner", "x"), (None, 0, None, "y")]
    turns = spark.createDataFrame(made, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    examples = chat.format_replies(turns)
    assert {(r.conv_id, r.example) for r in examples.collect()} == {(1, 3), (1, 5), (1, 6), (2, 2), (3, 1), (4, 1), (None, 1)}
    for row in chat.summarize(examples).collect():
        own = [(r or "", t or "") for c, _, r, t in made if c == row["conv_id"]]
        replies = "".join(t for r, t in own if r == "assistant")
        assert row["n_turns"] == len(own) and row["loss_chars"] == len(replies)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()
    assert chat.summarize(chat.format_replies(turns.limit(0))).count() == 0


def test_licences_are_found_in_any_layout(spark, docs, empty):
    mit = LICENSES[0][1]
    texts = ["Copyright (c) 2020 Some One\n\n" + mit.upper().replace("\n", "\n# "), "text\nreleased under the  MIT Licence\nmore", mit + " extra", None, ""]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license_id, r.line) for r in found) == [(0, "MIT", None), (1, "MIT", 2)]
    assert licenses.scan(docs).count() == 0 and licenses.scan(empty).count() == 0


def test_whole_licences_and_file_headers_are_found(spark):
    stored = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "Unlicense", "Zlib"]
    full = {name: max((t for n, t in LICENSES if n == name), key=len) for name in stored}
    bsd = next(t for n, t in LICENSES if n == "BSD-3-Clause")
    gnu = "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation{} of the License"
    made = [(name, None, text) for name, text in full.items()]
    made += [("GPL-2.0-only", None, full["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
             ("BSD-3-Clause", None, re.sub(r"^\d\.", "*", bsd, flags=re.M)), ("BSD-3-Clause", None, re.sub(r"^(\d)\.", r"(\1)", bsd, flags=re.M)),
             ("Apache-2.0", 3, '# Copyright 2020 Some One\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not\nx = 1'),
             ("Apache-2.0", 1, '// Licensed under the Apache\n// License, Version 2.0 (the "License"); you may not'),
             ("GPL-3.0-or-later", 2, "# Lamp is free software: you can redistribute it and/or modify\n# " + gnu.format(", either version 3") + ", or\n# (at your option) any later version.\nx = 1"),
             ("GPL-2.0-only", 1, gnu.format("; version 2") + ".\nx = 1"),
             (None, None, gnu.format("; version 2") + " or later.\nx = 1"), (None, None, full["MPL-2.0"][:5000])]
    found = licenses.scan(spark.createDataFrame([(k, x[2]) for k, x in enumerate(made)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license_id, r.line or 0) for r in found) == [(k, name, line or 0) for k, (name, line, _) in enumerate(made) if name]


def test_quality_on_held_out_labels(spark, sf01, empty):
    scored = quality.document_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, quality int")
    model = quality.train(empty, labels)
    assert [r[0] for r in spark.createDataFrame([(None,), ("x",)], "t string").select(quality.scorer(model)("t")).collect()] == [0.5, 0.5]


def test_centres_are_fitted_in_bounded_memory():
    rng = np.random.default_rng(5)
    sample = neighbours.unit(rng.standard_normal((30_000, 8)))
    tracemalloc.start()
    middle = neighbours.centres(sample, 1_000, rounds=1)
    probes = neighbours.probes_needed(sample, middle, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all likenesses of vectors and centres at once are 240 MB
    assert (neighbours.nearest_centre(sample[:500], middle) == (sample[:500] @ middle.T).argmax(axis=1)).all()
    assert 1 <= probes <= 1_000


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 24)) + 3 * rng.standard_normal((20, 24))[rng.integers(0, 20, 2000)]
    points[100:120] = points[100]
    made = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [1.0])]
    vectors = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for own, group in found.groupby("query_id"):
        likeness = units @ units[own]
        likeness[own] = -2
        hits += (group.score >= np.sort(likeness)[-5] - 1e-12).sum()
        assert np.allclose(group.score, likeness[group.vec_id]) and sorted(group["rank"]) == [1, 2, 3, 4, 5]
    assert len(found) == 200 and hits >= 180
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [101, 102, 103, 104, 105]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
