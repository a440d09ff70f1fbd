"""The five stages of the corpus pipeline, each on made-up documents with odd rows and clashing columns."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, cut string, _spans string, _copies int, _copy int, copies int, row string, others string, changed int"
OWN = ("cut", "spans", 7, 8, 9, "row", "others", 10)
WORDS = "river stone quiet lamp orbit maple seven copper drift hollow ember signal".split()


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(WORDS[k] + ("." if k % 5 == 0 else "") for k in draw.integers(0, len(WORDS), n))


def frame(spark, texts, source="web"):
    """texts: (doc_id, text)."""
    return spark.createDataFrame([(i, text, "en", source, None if text is None else len(text), *OWN) for i, text in texts], SCHEMA).repartition(3)


def kept(result):
    """doc_id and text; all other columns must have come through unchanged."""
    rows = result.collect()
    assert all(tuple(r)[5:] == OWN and (r["text"] is None or r["n_chars"] == len(r["text"])) for r in rows)
    return Counter((r["doc_id"], r["text"]) for r in rows)


def test_quality_stage_drops_bad_texts_only(spark, tmp_path):
    good = [(k, prose(k, 80)) for k in range(0, 200, 2)]
    bad = [(k, "$$$ WIN | CASH !!! " * 12 + str(k)) for k in range(1, 200, 2)]
    spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = kept(corpus_pipeline.keep_good_texts(spark, frame(spark, [*good, *bad, good[0]]), str(tmp_path)))
    assert found == Counter([*good, good[0]])


def test_one_of_near_copies_stays(spark):
    long = prose(1, 3000)
    texts = [(5, long), (9, long), (7, long + " end"), (2, prose(2, 3000)), (2, prose(2, 3000)), (11, ""), (12, None), (None, long)]
    assert kept(corpus_pipeline.keep_one_of_near_copies(spark, frame(spark, texts), "")) == Counter([(5, long), texts[3], (11, ""), (None, long)])


def test_repeated_passages_are_cut_out(spark):
    shared = "An avenue of old lime trees leads from the gate to the lake — über alles schön. "
    texts = [(1, "one " + shared), (2, shared + "two"), (3, None), (4, ""), (5, shared), (None, shared)]
    assert kept(corpus_pipeline.cut_repeated_passages(spark, frame(spark, texts), "")) == Counter([texts[0], (2, "two"), (3, None), (4, ""), (5, ""), (None, shared)])


def test_mix_takes_documents_as_often_as_the_mix_says(spark):
    docs = frame(spark, [(k, prose(k, 50 + k)) for k in range(60)], "a").unionByName(frame(spark, [(k, prose(k, 60)) for k in range(100, 140)], "b"))
    docs = docs.unionByName(frame(spark, [(200, None), (None, "no id")], "b"))
    copies = {r["doc_id"]: r["copies"] for r in corpus_pipeline.mixing.mix(docs.where("doc_id IS NOT NULL")).collect()}
    found = kept(corpus_pipeline.mix_sources(spark, docs, ""))
    assert {i: n for (i, _), n in found.items() if i is not None} == {i: n for i, n in copies.items() if n}
    assert found[None, "no id"] == 1 and max(found.values()) > 1


def test_last_stage_packs_every_document(spark):
    packed = corpus_pipeline.pack_sequences(spark, frame(spark, [(1, prose(1, 4000)), (2, ""), (3, None)]), "")
    lengths = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert {r["doc_id"] for r in lengths} == {1, 2, 3} and all(r["n"] == r["tokens"] for r in lengths)


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_in_a_row(spark, sf001, tmp_path, empty):
    folder = sf001
    if empty:
        folder = str(tmp_path)
        for name in ("documents", "labels"):
            spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert (packed.count() == 0) == empty
