"""The prefix trie of conversations: which openings they share, and what computing each only once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.llm import tables

#: Turns that are compared together at first.
BLOCK = 4
#: Stands for the empty opening, which all conversations share.
ROOT = bytes(16)
#: A parent with more than one in this many of all nodes as children is looked up without a shuffle; there are fewer such parents than this.
HEAVY = 1000
#: Conversations ending at one node are listed in ranges of 2^16 ids.
RANGE_BITS = 16


def _digests(turns: list[dict]) -> list[bytes]:
    """One digest for each opening of a conversation: entry d stands for its first d turns."""
    found = [ROOT]
    for turn in turns:
        role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
        found.append(hashlib.blake2b(found[-1] + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest())
    return found


def turn_blocks(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each conversation's turns in blocks of ``block``, the last of which may be shorter.

    Columns: conv_id; above and digest (the openings before and after the block); nodes, one for
    each turn in it, with its depth, the characters of its text, and ``up``: the openings that are
    1, 2, 4, 8 and so on turns shorter; last.  A conversation without turns gives one empty block.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    node = pa.struct([("node", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()), ("up", pa.list_(pa.binary()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                turns = turns or []
                digests = _digests(turns)
                for start in range(0, max(len(turns), 1), block):
                    stop = min(start + block, len(turns))
                    nodes = [{"node": digests[d], "depth": d, "chars": len(turns[d - 1]["text"] or ""), "up": [digests[d - (1 << k)] for k in range(d.bit_length())]}
                             for d in range(start + 1, stop + 1)]
                    rows.append((conv_id, digests[start], digests[stop], nodes, stop == len(turns)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(column, of) for column, of in zip(columns, (batch.schema[0].type, pa.binary(), pa.binary(), pa.list_(node), pa.bool_()))],
                                             ["conv_id", "above", "digest", "nodes", "last"])

    turns = conversations.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return turns.mapInArrow(cut, f"conv_id {kind}, above binary, digest binary, nodes array<struct<node: binary, depth: long, chars: long, up: array<binary>>>, last boolean")


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations`` (conv_id, turns: an array of role and text; one row each), and where each ends.

    The first table has one row per distinct opening, the empty one included: node (its digest),
    depth, conv_id (the smallest that begins with it), parent_conv_id (that of the opening one turn
    shorter), n_convs, n_children, n_leaves (openings below it, or itself, that nothing continues)
    and saved_chars: characters that needn't be read again if every opening below is read once.
    The second has node and conv_id of each conversation's last turn.

    Whole blocks of turns are grouped first.  Only where an opening is continued by several
    different blocks are these compared turn by turn; a block without siblings holds no branch.

    A null role, text or array of turns counts as empty.  Repeated rows are separate conversations.
    A null conv_id counts as a member, but is never the smallest.  No rows give an empty trie.  A
    conversation has to fit into a task's memory; a group of equal ones doesn't.
    """
    blocks = tables.materialize(turn_blocks(conversations, block))
    # The nodes follow from the digest; as part of the key they let Spark aggregate by hash.
    distinct = tables.materialize(blocks.where(F.size("nodes") > 0).groupBy("above", "digest", "nodes").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    alone = distinct.groupBy("above").agg(F.count("*").alias("siblings"), F.max("digest").alias("only")).where("siblings = 1").select("only")
    turn = ["n_convs", "conv_id", F.inline("nodes")]
    unbranched = distinct.join(alone, F.col("digest") == F.col("only"), "left_semi").select(*turn)
    compared = distinct.join(alone, F.col("digest") == F.col("only"), "left_anti").select(*turn).groupBy("node", "depth", "chars", "up").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    root = blocks.where(F.col("above") == F.lit(ROOT)).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    nodes = unbranched.unionByName(compared).unionByName(root.select("*", F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), F.array().cast("array<binary>").alias("up")))

    nodes = tables.materialize(nodes)
    children = nodes.groupBy(F.get("up", F.lit(0)).alias("of")).agg(F.count("*").alias("n_children"))
    nodes = tables.materialize(_with_sums(nodes, children).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_chars": (F.col("n_convs") - 1) * F.col("chars")}))
    # After each round a node's sums cover twice as many turns below it.
    rounds = int(nodes.agg(F.max(F.size("up"))).first()[0] or 0)
    for k in range(rounds):
        below = nodes.where(F.size("up") > k).groupBy(F.get("up", F.lit(k)).alias("of")).agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_chars").alias("saved"))
        summed = _with_sums(nodes, below)
        nodes = tables.materialize(summed.withColumns({"n_leaves": F.col("n_leaves") + F.col("leaves"), "saved_chars": F.col("saved_chars") + F.col("saved")}).drop("leaves", "saved"))
    return _with_parents(nodes), blocks.where("last").select(F.col("digest").alias("node"), "conv_id")


def _with_sums(nodes: DataFrame, sums: DataFrame) -> DataFrame:
    """Adds the columns of ``sums`` for the node it is of, 0 where it has none."""
    joined = nodes.join(sums, F.col("node") == F.col("of"), "left").drop("of")
    return joined.fillna(0, [column for column in sums.columns if column != "of"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id.  Children of the few parents that have very many aren't dealt to tasks by parent."""
    total = nodes.count()
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    parents = nodes.select(F.col("node").alias("of"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") * HEAVY > total).alias("heavy")).where("n_children > 0")
    heavy, light = F.broadcast(parents.where("heavy")), parents.where("not heavy")  # fewer than HEAVY rows
    below = nodes.withColumn("parent", F.get("up", F.lit(0)))
    of_parent = F.col("parent") == F.col("of")
    root = below.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    return below.join(heavy, of_parent).select(columns).unionByName(
        below.join(heavy, of_parent, "left_anti").where("parent IS NOT NULL").join(light, of_parent).select(columns)).unionByName(root.select(columns))


def end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the digest of the decimal ids of all conversations ending there, in rising order with commas between.

    Ids are joined within ranges, and each node's ranges are then hashed one after another, so that
    no task holds all ids of a node.
    """
    listed = ends.where("conv_id IS NOT NULL").groupBy("node", F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((node, ids.as_py()) for batch in batches for node, ids in zip(batch.column(0).to_pylist(), batch.column(2)))
        found = []
        for node, same in groupby(rows, key=itemgetter(0)):
            sha = hashlib.sha256(next(same)[1].encode())
            for _, ids in same:
                sha.update(b"," + ids.encode())
            found.append((node, sha.hexdigest()))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(("node", "ends_sha256"), row)) for row in found])
                found = []
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(("node", "ends_sha256"), row)) for row in found])

    return listed.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node binary, ends_sha256 string")


def summarize(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The trie's nodes, with a digest of the conversations ending at each in place of their list."""
    digests = end_digests(ends).withColumnRenamed("node", "of")
    return nodes.join(digests, F.col("node") == F.col("of"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
