"""Similarity join of documents on word n-grams, through a MinHash LSH forest.

Each tree of the forest is a trie over another part of the documents'
signatures. Two documents are candidates if they share a prefix in any tree.
Prefixes start long, which few but very similar documents share. After each round
the similarities found tell which share of all links such prefixes reach; while
it is below the target, prefixes are shortened by one value. At the similarity
threshold itself ``shortest_prefix`` reaches the target, so rounds end there.
Candidates are first compared by their signatures, then exactly by their n-grams.

Large groups are compared in pairs of blocks, each pair in a task of its own,
and tasks return counts and a spanning forest, never the pairs themselves. The
comparisons inside a group still grow with the square of its distinct texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestar.llm.components import components
from lodestar.llm.staging import address, kept_rows, small_batches, staged, text_of
from lodestar.tables import read_table

NGRAM_WORDS = 5
THRESHOLD = 0.8
TREES = 24
LONGEST_PREFIX = 8
TARGET_RECALL = 0.999
SIGNATURE_SLACK = 0.15  # over four standard errors of the similarity that a signature shows
BLOCK_ROWS = 512
COLUMNS_AT_ONCE = 8192

_words = re.compile(r"\w+").findall
_factors = np.random.default_rng(11).integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)


def reached(similarity: np.ndarray | float, length: int, trees: int = TREES) -> np.ndarray | float:
    """The probability that two documents share a prefix of ``length`` in at least one tree."""
    return 1 - (1 - similarity ** length) ** trees


def shortest_prefix(threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> int:
    """The longest prefix with which pairs at ``threshold`` meet with probability ``recall``."""
    return max((n for n in range(1, LONGEST_PREFIX + 1) if reached(threshold, n) >= recall), default=1)


def ngrams(text: str, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's lower-case word n-grams.

    A text of fewer than ``n`` words has one n-gram, all of them; a text
    without words has none.
    """
    words = _words(text.lower())
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for i in range(width):
        grams = (grams ^ hashes[i:i + len(grams)]) * _factors[i]
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def signature(grams: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of the n-grams under each of ``size`` hash functions."""
    smallest = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), COLUMNS_AT_ONCE):
        part = np.multiply.outer(_factors[8:8 + size], grams[start:start + COLUMNS_AT_ONCE])
        smallest = np.minimum(smallest, part.min(axis=1))
    return smallest


def _sign(docs: DataFrame) -> DataFrame:
    """``id, doc, grams, signature``: a hash of the n-gram set, and ``LONGEST_PREFIX`` bytes for each tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, signatures = [], []
            for text in batch["text"].to_pylist():
                grams = ngrams(text)
                sets.append(np.int64(xxh64_intdigest(grams.tobytes()) - (1 << 63)) if len(grams) else None)
                signatures.append((signature(grams, TREES * LONGEST_PREFIX) >> np.uint64(40)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["doc"], pa.array(sets, pa.int64()),
                                              pa.array(signatures, pa.binary())], ["id", "doc", "grams", "signature"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, doc long, grams long, signature binary")


def _sharing_prefixes(nodes: DataFrame, length: int) -> DataFrame:
    """The members of each trie node of depth ``length``, as ``_compare`` takes them.

    Few nodes have more than one member, so signatures are sent only to those.
    """
    prefix = F.substring("signature", F.col("tree") * LONGEST_PREFIX + 1, F.lit(length))
    keys = (nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
            .select(F.xxhash64("tree", prefix).alias("key"), "node"))
    met = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").select("key")
    return (keys.join(met, "key", "left_semi").join(nodes, "node")
            .select("key", "node", "copies", F.col("signature").alias("payload")))


def _candidate_links(nodes: DataFrame) -> DataFrame:
    """Links by signature, from prefixes short enough to reach ``TARGET_RECALL`` of them."""
    length = LONGEST_PREFIX
    while True:
        members = staged(_sharing_prefixes(nodes, length), "members")
        links = staged(_compare(members, _by_signature, length), "candidates")
        found, expected = links.agg(F.sum("found"), F.sum("expected")).first()
        if length <= shortest_prefix() or not expected or found / expected >= TARGET_RECALL:
            return links
        length -= 1


def _by_signature(payloads: list[bytes]) -> np.ndarray:
    """Similarities that signatures show; 0 for pairs that are surely below the threshold."""
    rows = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
    same = np.zeros((len(rows), len(rows)), np.uint8)
    for column in rows.T:
        same += column[:, None] == column
    shown = same.astype(np.float32) / rows.shape[1]
    return np.where(shown >= THRESHOLD - SIGNATURE_SLACK, shown, 0)


def _by_ngrams(payloads: list[str]) -> np.ndarray:
    """Jaccard similarities of n-gram sets; 0 below the threshold."""
    sets = [ngrams(text) for text in payloads]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        has = np.zeros((len(sets), COLUMNS_AT_ONCE if shared.sum() > COLUMNS_AT_ONCE else int(shared.sum())), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes - common
    return np.where(common >= THRESHOLD * union - 1e-4, common / union, 0)


def _compare(members: DataFrame, similar: Callable[[list], np.ndarray], length: int = 0) -> DataFrame:
    """Compare the members of each group, in pairs of blocks.

    ``members`` has ``key, node, copies, payload``. Returns ``node, root,
    links``: per pair of blocks, the smallest node of those that links lead
    to, and how many rows the node's links reach. ``found`` and ``expected``
    estimate how many links prefixes of ``length`` find, and how many there are:
    a link of similarity ``s`` is met in ``TREES * s ** length`` trees on average.
    """
    sizes = members.groupBy("key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high")))
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (members.join(sizes.select("key", blocks.alias("blocks")), "key").withColumn("block", own)
            .withColumn("pair", F.explode(pairs)).select("key", "pair.*", "block", "node", "copies", "payload")
            .repartition(partitions, "key", "low", "high").sortWithinPartitions("key", "low", "high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("key", "low", "high", "block", "node", "copies", "payload")
        stream = (row for batch in small_batches(batches) for row in zip(*(batch[c].to_pylist() for c in columns)))
        out: list[tuple[np.ndarray, ...]] = []
        for (_, low, high), unit in groupby(stream, key=lambda row: row[:3]):
            # Equal rows of the table name the same node twice.
            block, nodes, copies, payloads = zip(*{row[4]: row[3:] for row in unit}.values())
            if len(nodes) > 1:
                similarity, block = similar(list(payloads)), np.array(block)
                linked = similarity > 0
                if low != high:
                    linked &= block[:, None] != block
                np.fill_diagonal(linked, False)
                nodes, copies = np.array(nodes), np.array(copies)
                root, before = nodes.copy(), None
                while before is None or (root != before).any():
                    before = root
                    root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
                some = linked.any(axis=1)
                sure = np.where(linked & (similarity >= THRESHOLD), similarity, np.inf)
                met = 1 / (TREES * sure ** length)
                found = np.where(np.isinf(sure), 0, met * reached(np.minimum(sure, 1), length))
                out.append((nodes[some], root[some], (linked @ copies)[some], found.sum(axis=1)[some],
                            np.where(np.isinf(sure), 0, met).sum(axis=1)[some]))
            if sum(len(part[0]) for part in out[-64:]) > 1000 or len(out) > 1000:
                yield flush(out)
                out = []
        if out:
            yield flush(out)

    def flush(out: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        kinds = [np.int64, np.int64, np.int64, np.float64, np.float64]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(k)) for c, k in zip(zip(*out), kinds)],
                                          ["node", "root", "links", "found", "expected"])

    return rows.mapInArrow(run, "node long, root long, links long, found double, expected double")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's class of near-equal documents and its number of links.

    A link is another row whose set of 5-word n-grams has a Jaccard similarity
    of 0.8 or more; exact copies and repeated rows count. ``class_id`` is the
    smallest id that links lead to, directly or through others (null if none of
    them has an id). Rows whose text is null or has no word have no links. Rows may
    share their id or have none. Returns ``id, doc, class_id, links, kept``, where
    ``doc`` is the row's address and ``kept`` marks the first row of its class by
    id (null first) and address. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), address(id_col, text_col).alias("doc"), text_of(text_col).alias("text"))
    signed = staged(_sign(texts), "signatures")
    # Rows with the same n-grams are one node.
    row = F.struct("id", "doc")
    nodes = staged(signed.filter("grams is not null").groupBy(F.col("grams").alias("node")).agg(
        F.count("*").alias("copies"), F.min("id").alias("smallest"), F.min(row).alias("first"),
        F.min("signature").alias("signature")), "nodes")
    groups = staged(components(_candidate_links(nodes).select("node", "root")), "groups")

    chosen = groups.join(nodes, "node").select("first", "node", "copies", F.col("root").alias("key"))
    members = (texts.join(chosen, (texts["doc"] == chosen["first.doc"]) & texts["id"].eqNullSafe(chosen["first.id"]))
               .select("key", "node", "copies", F.col("text").alias("payload")))
    links = staged(_compare(members, _by_ngrams), "links")
    classes = components(links.select("node", "root"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies", "smallest", "first").join(classes, "node", "left").join(counted, "node", "left")
    known = staged(known.select("node", "smallest", "first", F.coalesce("root", "node").alias("root"),
                                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "classes")
    names = known.groupBy("root").agg(F.min("smallest").alias("class_id"), F.min("first").alias("head"))
    found = known.join(names, "root").select("node", "class_id", "links", "head")
    return (signed.select("id", "doc", F.col("grams").alias("node")).join(found, "node", "left")
            .select("id", "doc", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links"),
                    F.coalesce(F.struct("id", "doc").eqNullSafe(F.col("head")) | F.col("node").isNull(), F.lit(True))
                    .alias("kept")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of near-equal documents, with all columns."""
    return kept_rows(docs, similar_documents(docs, id_col, text_col), id_col, text_col)


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal documents, and the number of links, of every document."""
    found = similar_documents(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", F.col("links").alias("n_links"))
