"""Tokens per document, counted without building any document's ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import tables
from feedrank.llm.tokens import BREAK, PreTokens, default_tokenizer, encoder

CONTEXT_TOKENS = 512


@lru_cache(maxsize=2)
def _sizes(tokenizer_file: str) -> PreTokens:
    """Token count by pre-token; lives as long as the worker process, across its tasks."""
    return PreTokens(encoder(tokenizer_file), len)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row's whole text.

    Each distinct pre-token is tokenized once per worker; a document's count is the sum over its
    pre-token frequencies.  The frequencies stay inside the task that read the text, so nothing
    is shuffled.  Null and empty texts have 0 bytes and 0 tokens; repeated rows are each counted;
    columns other than doc_id and text are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _sizes(tokenizer_file)
        for batch in batches:
            totals = []
            for text in batch.column(1):
                first, *rest = BREAK.split(text.as_py())
                frequencies = Counter(rest)
                totals.append(len(sizes.encoder.ids(first)) + sum(n * sizes[word] for word, n in frequencies.items()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = tables.texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = sized.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of all documents, marking those too long for one context of 512 tokens."""
    counts = count_tokens(tables.read(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
