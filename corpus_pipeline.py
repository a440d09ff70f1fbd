"""From raw documents to packed training sequences, in five stages.

run(spark, "/data/corpus") reads documents and labels there and returns the packed pieces.
Each stage takes (spark, docs, tables_dir) and reads all rows that the stage before it wrote.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import mixing, packing, quality, repeated_passages, simhash, tables
from feedrank.llm.tokens import default_tokenizer
from feedrank.session import output_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects (score below 0.5).

    A null text is judged as an empty one.  Repeated rows are judged alike.
    """
    model = quality.train(docs, tables.read(spark, tables_dir, "labels"))
    return docs.where(quality.scorer(model)("text") >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group, once.

    Rows without doc_id stay, as no group is named after them.  Of several rows with one doc_id any one stays.
    """
    groups = simhash.near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words=3, max_distance=2)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out passages that a document with a smaller doc_id holds; n_chars follows the text.

    A document of which nothing is left stays as an empty one.  A null text stays null.  Repeated
    rows are cut alike.
    """
    others = F.struct(*[column for column in docs.columns if column not in ("doc_id", "text")]).alias("others")
    left = repeated_passages.remove_repeats(docs.select("doc_id", "text", others))
    text = F.when(F.col("cut.n_removed") > 0, repeated_passages.whole_characters("cut.kept")).otherwise(F.col("text"))
    cut = left.select("doc_id", text.alias("text"), "others", (F.col("cut.n_removed") > 0).alias("changed"))
    count = F.when(F.col("changed"), F.char_length("text")).otherwise(F.col("others.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[count.alias(column) if column == "n_chars" else F.col(column) if column in ("doc_id", "text") else F.col("others")[column].alias(column)
                        for column in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources meet their target weights.

    Rows without doc_id are taken once.
    """
    mixed = mixing.mix(docs.where("doc_id IS NOT NULL"))
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places all tokens into windows of 1,024.  A null or empty text is its end mark alone; repeated rows are packed as often as they come."""
    return packing.with_checksums(packing.pack(docs, default_tokenizer()))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in a table folder; each stage's result is kept as Parquet."""
    folder = output_dir(spark, "corpus_pipeline")
    docs = tables.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
