"""Packing whole documents into as few training windows as possible; only those longer than a window are cut."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrank.llm import tables
from feedrank.llm.bin_completion import Packing, fewest_bins
from feedrank.llm.tokens import batch_encoder, default_tokenizer
from feedrank.session import output_dir

WINDOW = 1024
END_OF_TEXT = 2
#: Bytes of ids that a task gathers before it hands them to Spark.
HANDED_OVER = 8 << 20


def cut_long(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end: int = END_OF_TEXT) -> DataFrame:
    """The ids of all documents, in pieces of at most ``window``; the first piece of a document takes what the others leave.

    Columns: doc_id, piece, start, length, ids (little-endian unsigned 32-bit), ids_crc32, and task
    and place: the piece is the place-th of its length that this task has cut.
    """
    narrow = tables.texts(docs)
    kind = narrow.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = batch_encoder(tokenizer_file), TaskContext.get().partitionId()
        seen, last, schema = [0] * (window + 1), np.array([end], np.uint32), None
        rows, held = [], 0

        def take() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([("doc_id", batch.schema[0].type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                                          ("ids_crc32", pa.int64()), ("task", pa.int32()), ("place", pa.int64())])
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.each(batch.column(1))):
                ids = np.append(found, last).astype("<u4")
                stops = range((len(ids) - 1) % window + 1, len(ids) + 1, window)
                for piece, stop in enumerate(stops):
                    start = max(stop - window, 0)
                    data = ids[start:stop].tobytes()
                    rows.append((doc_id, piece, start, stop - start, data, zlib.crc32(data), task, seen[stop - start]))
                    seen[stop - start] += 1
                held += ids.nbytes
                if held >= HANDED_OVER:
                    yield take()
                    rows, held = [], 0
        if schema:
            yield take()
        encoder.forget()
        tables.release_memory()

    return narrow.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, ids_crc32 long, task int, place long")


def _slots(spark: SparkSession, packing: Packing) -> DataFrame:
    """Which pieces go where: of each length, those numbered from ``first`` to below ``stop`` fill ``copies`` places in each sequence from ``sequence`` on."""
    rows, used, sequence = [], {}, 0
    for repeats, filling in packing:
        offset = 0
        for length, copies in filling:
            first = used.get(length, 0)
            used[length] = first + repeats * copies
            rows.append((length, first, used[length], copies, sequence, offset))
            offset += copies * length
        sequence += repeats
    return spark.createDataFrame(rows, "length long, first long, stop long, copies long, sequence long, at long")


def pack_whole(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end: int = END_OF_TEXT) -> DataFrame:
    """Every document's tokens, placed into as few sequences of at most ``window`` tokens as the search finds.

    Columns: doc_id, piece (from 0), start (the document's tokens before the piece), length, ids
    (little-endian unsigned 32-bit), ids_crc32, sequence_id and offset (tokens before the piece in
    its sequence).  A document's ids end with ``end``, so a null or empty text is that one id.
    Repeated rows are packed as often as they come; columns other than doc_id and text are
    ignored; an empty table gives no rows.

    Pieces of one length can stand in for each other, so the packing is solved for the numbers of
    pieces by length, of which there are fewer than ``window`` however large the corpus.  Each
    piece then finds its place from its number among those of its length.  The pieces are stored
    first: a lost executor can't change their numbers, and ids take no part in the shuffles unless asked for.
    """
    spark = docs.sparkSession
    path = output_dir(spark, "best_fit_packing")
    cut_long(docs, tokenizer_file, window, end).write.parquet(path)
    pieces = spark.read.parquet(path)
    whole, parts = pieces.where(F.col("length") == window), pieces.where(F.col("length") < window)
    by_task = parts.groupBy("length", "task").agg((F.max("place") + 1).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}  # fewer than window rows
    slots = _slots(spark, fewest_bins(counts, window))  # at most a few for each length

    numbered = parts.join(before, ["length", "task"]).withColumn("number", F.col("before") + F.col("place"))
    placed = numbered.join(F.broadcast(slots.withColumnRenamed("length", "of_length")),
                           (F.col("length") == F.col("of_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("stop")))
    columns = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]
    return placed.select(*columns, F.expr("sequence + (number - first) div copies").alias("sequence_id"),
                         F.expr("at + (number - first) % copies * length").alias("offset")).unionByName(
        whole.select(*columns, (-1 - F.shiftleft(F.col("task").cast("long"), 33) - F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def whole_document_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document lies in as few sequences of 1,024 tokens as possible, with checksums in place of ids."""
    return pack_whole(tables.read(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer()).drop("ids")
