"""A prefix trie over conversations, built by rolling up their turns.

Conversations that begin alike share nodes: the node of depth ``d`` stands for
one sequence of ``d`` turns. Turns lie side by side in blocks of ``WIDTH``
columns, so one SQL ``ROLLUP`` aggregates all prefixes of a block together.
Longer conversations continue in further blocks, keyed by the node at which the
block before them ended.

A node is addressed by the exclusive or of 128-bit hashes of its turns, each
taken together with its depth; its parent's address follows by removing the
last turn's hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.conversations import totals_before
from lodestar.llm.staging import staged

WIDTH = 8
IDS_A_CHUNK = 4096
NODE = ["depth", "a", "b"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text`` with depths from 1 on.

    Turns are ordered by ``turn`` (null first), then role and text. Null roles
    and texts become empty. Rows without a ``conv_id`` belong to no
    conversation and are left out.
    """
    rows = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = totals_before(rows, "conv_id", "turn", ["turn", "role", "text"], {"before": F.lit(1)})
    return placed.select("conv_id", (F.col("before") + 1).alias("depth"), "role", "text")


def turn_hashes(turns: DataFrame) -> DataFrame:
    """Hashes and length in place of the text of each turn."""
    return turns.select("conv_id", "depth", F.xxhash64("role", "text").alias("a"),
                        F.xxhash64(F.lit(1), "role", "text").alias("b"), F.char_length("text").alias("chars"))


def _blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, block, turns, a, b``: up to ``WIDTH`` turns in a row, and the exclusive or of their hashes."""
    placed = F.when(F.col("depth").isNotNull(), F.struct(
        "depth", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64(F.lit(1), "depth", "b", "a").alias("b"), "chars"))
    block = F.coalesce(F.floor((F.col("depth") - 1) / WIDTH), F.lit(0))
    grouped = turns.groupBy("conv_id", block.alias("block")).agg(F.sort_array(F.collect_list(placed)).alias("turns"))
    return grouped.select("*", _all_of("turns", "a").alias("a"), _all_of("turns", "b").alias("b"))


def _all_of(turns: str | Column, field: str) -> Column:
    return F.aggregate(turns, F.lit(0).cast("long"),
                       lambda total, turn: total.bitwiseXOR(F.coalesce(turn[field], F.lit(0))))


def _rolled_up(blocks: DataFrame, measures: str) -> DataFrame:
    """All prefixes of the blocks with their measures: ``depth, a, b, last`` and the measures.

    ``last`` is the prefix's last turn, null at the root.
    """
    names = [f"t{i}" for i in range(WIDTH)]
    columns = ", ".join(names)
    wide = blocks.select("*", *(F.get("turns", F.lit(i)).alias(name) for i, name in enumerate(names)))
    prefixes = blocks.sparkSession.sql(
        f"SELECT block, key_a, key_b, array({columns}) AS path, {WIDTH} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{wide}} GROUP BY block, key_a, key_b, ROLLUP ({columns})", wide=wide)
    # A block's empty prefix is the last node of the block before it, but for the root.
    own = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.get("path", F.col("level") - 1).isNotNull())
    return prefixes.filter(own).select(
        (F.col("block") * WIDTH + F.col("level")).alias("depth"), F.get("path", F.col("level") - 1).alias("last"),
        *(F.col("key_" + x).bitwiseXOR(_all_of("path", x)).alias(x) for x in "ab"),
        *prefixes.columns[5:])


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in chunks first; then each node's chunks stream through one
    hash, which has to read them in order.
    """
    chunks = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_A_CHUNK).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
              .repartition(*NODE).sortWithinPartitions(*NODE, "chunk"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *place, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
                if place == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = place, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    return chunks.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[], [], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id, depth, a, b, chars``, depths from 1 on without gaps).

    A row with a null depth names a conversation that may have no turns. Each
    node has its smallest member ``conv_id``, ``depth``, ``parent_conv_id``
    (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` in its
    subtree, ``saved_tokens`` (characters that members after the first need not
    repeat, summed over its subtree) and ``ends_sha256``. No conversations give
    no nodes.
    """
    plain = staged(_blocks(turns), "turn-blocks")
    blocks = totals_before(plain, "conv_id", "block", ["block"], {"key_a": F.col("a"), "key_b": F.col("b")},
                           F.bit_xor, Column.bitwiseXOR).select("conv_id", "block", "key_a", "key_b", "turns")

    nodes = staged(_rolled_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").select(
        *NODE, "conv_id", "n_convs",
        *(F.col(x).bitwiseXOR(F.col("last")[x]).alias("parent_" + x) for x in "ab"),
        ((F.col("n_convs") - 1) * F.coalesce(F.col("last")["chars"], F.lit(0))).alias("saved")), "trie-nodes")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"),
                                                 F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    # Every node is credited to its smallest member. A subtree then holds the
    # credits of all its members, less those its own smallest member has above it.
    credits = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"),
                                           F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    subtrees = _rolled_up(blocks.join(credits, "conv_id"), "sum(saved) AS all_saved, sum(leaves) AS n_leaves").drop("last")
    ends = plain.groupBy("conv_id").agg(F.sum(F.size("turns")).alias("depth"), F.bit_xor("a").alias("a"),
                                        F.bit_xor("b").alias("b"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                           F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (totals_before(nodes, "conv_id", "depth", ["depth"], {"above": F.col("saved")})
            .join(subtrees, NODE).join(_end_digests(ends), NODE, "left")
            .join(parents, ["depth", "parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
