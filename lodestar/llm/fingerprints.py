"""Document fingerprints: Merkle trees over sections and paragraphs.

Equal texts have equal roots. Between two different texts, only branches with
different digests are followed, which finds the changed paragraphs and, from
the checksums of short pieces inside them, how alike the texts are.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.staging import small_batches, text_of
from lodestar.tables import read_table

PIECE_BYTES = 16
SECTION_PARAGRAPHS = 8  # on average
BLOCKS_A_PARTITION = 4
FIRST_ID = -(1 << 63)

_numbers = np.random.default_rng(7)
_BYTE_VALUES = _numbers.integers(1, 1 << 63, 256, np.uint64)
_PLACE_FACTORS = _numbers.integers(1, 1 << 63, PIECE_BYTES, np.uint64) | np.uint64(1)
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n", np.uint8))


class Paragraph(NamedTuple):
    digest: bytes
    pieces: np.ndarray  # checksums of short pieces, in order


class Fingerprint(NamedTuple):
    root: str
    sections: list[tuple[bytes, list[Paragraph]]]


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin and their checksums. Pieces end at punctuation or when full."""
    place = np.arange(len(data))
    after_break = np.zeros(len(data), np.int64)
    after_break[1:] = np.where(_BREAKS[data[:-1]], place[1:], 0)
    inside = (place - np.maximum.accumulate(after_break)) % PIECE_BYTES
    starts = np.flatnonzero((inside == 0))
    sums = np.add.reduceat(_BYTE_VALUES[data] * _PLACE_FACTORS[inside], starts)
    return starts, (sums >> np.uint64(32)).astype("<u4")


def fingerprint(text: str) -> Fingerprint:
    """The tree of a text. Paragraphs are its lines."""
    data = text.encode()
    lines = data.split(b"\n")
    if data:
        starts, sums = _pieces(np.frombuffer(data, np.uint8))
        ends = np.cumsum([len(line) + 1 for line in lines])
        parts = np.split(sums, np.searchsorted(starts, ends[:-1]))
    else:
        parts = [np.zeros(0, "<u4")]
    return _grow(Paragraph(_digest(line), pieces) for line, pieces in zip(lines, parts))


def _grow(paragraphs: Iterable[Paragraph]) -> Fingerprint:
    """Sections and root over paragraphs.

    A section ends after a paragraph whose digest falls in a fixed class, so an
    inserted paragraph changes its own section only.
    """
    sections, current = [], []
    for paragraph in paragraphs:
        current.append(paragraph)
        if paragraph.digest[0] % SECTION_PARAGRAPHS == 0:
            sections.append(current)
            current = []
    if current:
        sections.append(current)
    tree = [(_digest(b"".join(p.digest for p in section)), section) for section in sections]
    return Fingerprint(hashlib.sha256(b"".join(digest for digest, _ in tree)).hexdigest(), tree)


def stored(tree: Fingerprint) -> bytes:
    """A fingerprint as bytes, about a quarter of its text's size.

    The number of paragraphs and of each one's pieces, then the paragraphs'
    digests, then the pieces. Everything above the paragraphs follows from these.
    """
    paragraphs = [paragraph for _, section in tree.sections for paragraph in section]
    sizes = np.array([len(paragraphs), *(len(p.pieces) for p in paragraphs)], "<u4")
    return b"".join([sizes.tobytes(), *(p.digest for p in paragraphs), *(p.pieces.tobytes() for p in paragraphs)])


def restored(data: bytes) -> Fingerprint:
    """The fingerprint that ``stored`` wrote."""
    count = int.from_bytes(data[:4], "little")
    sizes = np.frombuffer(data, "<u4", count, 4)
    first = 4 + 4 * count
    digests = [data[i:i + 16] for i in range(first, first + 16 * count, 16)]
    pieces = np.split(np.frombuffer(data, "<u4", offset=first + 16 * count), np.cumsum(sizes[:-1]))
    return _grow(map(Paragraph, digests, pieces))


def changed_paragraphs(a: Fingerprint, b: Fingerprint) -> list[tuple[int, Paragraph]]:
    """Paragraphs of ``a``, with their line numbers, that ``b`` does not have."""
    if a.root == b.root:
        return []
    shared = Counter(digest for digest, _ in b.sections)
    spare = Counter(p.digest for digest, section in b.sections for p in section)
    line, unmatched = 0, []
    for digest, section in a.sections:
        if shared[digest] > 0:
            shared[digest] -= 1
            spare.subtract(p.digest for p in section)
        else:
            unmatched += enumerate(section, line)
        line += len(section)
    changed = []
    for line, paragraph in unmatched:
        if spare[paragraph.digest] > 0:
            spare[paragraph.digest] -= 1
        else:
            changed.append((line, paragraph))
    return changed


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Share of pieces that two texts have in common, from 0 to 1 (equal texts)."""
    if a.root == b.root:
        return 1.0
    total = sum(len(p.pieces) for tree in (a, b) for _, section in tree.sections for p in section)
    left, right = ([p.pieces for _, p in changed_paragraphs(*pair)] for pair in ((a, b), (b, a)))
    apart = sum(map(len, left)) + sum(map(len, right))
    if left and right:
        (x, n), (y, m) = (np.unique(np.concatenate(side), return_counts=True) for side in (left, right))
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        apart -= 2 * int(np.minimum(n[i], m[j]).sum())
    return max(0.0, 1.0 - apart / total) if total else 0.0


def in_blocks(docs: DataFrame, id_col: str) -> DataFrame:
    """Rows in descending order of id, in blocks that each end with the next block's first row.

    Adds ``block`` and ``guest`` (true for that extra row). The last block ends
    with the very first row, so every row has a successor in its own block.
    Rows are partitioned by block and sorted; ids are taken to be unique.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = BLOCKS_A_PARTITION * partitions
    order = F.coalesce(F.col(id_col), F.lit(FIRST_ID))
    ids = docs.select(order.alias("id"))
    shares = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(ids.agg(F.percentile_approx("id", shares, 20 * blocks)).first()[0] or []))
    block = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda bound: bound <= order))
    # One row per block.
    tops = sorted((row["block"], row["top"]) for row in
                  docs.select(block.alias("block"), order.alias("id")).groupBy("block").agg(F.max("id").alias("top"))
                  .collect())
    guests = [(top, tops[i + 1 - len(tops)][0]) for i, (_, top) in enumerate(tops)]
    hosts = spark.createDataFrame(guests, "_top long, _host int")
    own = F.struct(block.alias("block"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("_host").alias("block"), F.lit(True).alias("guest"))
    return (docs.join(F.broadcast(hosts), order == F.col("_top"), "left")
            .select(*docs.columns, F.explode(F.when(F.col("_host").isNull(), F.array(own))
                                             .otherwise(F.array(own, visit))).alias("_at"))
            .select(*docs.columns, "_at.*")
            .repartition(partitions, "block").sortWithinPartitions("block", "guest", F.desc_nulls_last(id_col)))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    Documents follow each other by descending id, in a ring. The last
    ``n_chars // 2`` characters give way to as many (or all) of the next text.
    Returns the id, ``n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, ``first_change``, the first changed line (null:
    none), and both whole trees as ``tree, edited_tree``, from which ``restored``
    and ``likeness`` compare any two documents later. A null text counts as
    empty; a null id comes last; rows that share an id follow each other in any
    order.
    """
    rows = in_blocks(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, names = None, ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                             "near_next", "first_change", "tree", "edited_tree"]
        for batch in small_batches(batches):
            out = []
            for id_, text, block, guest in zip(*(batch[c].to_pylist() for c in ("id", "text", "block", "guest"))):
                tree = fingerprint(text)
                if last is not None and last[2] == block:
                    before, old, _, old_tree = last
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    new_tree = fingerprint(edited)
                    changes = changed_paragraphs(old_tree, new_tree)
                    out.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_tree.root,
                                new_tree.root, likeness(old_tree, new_tree), likeness(old_tree, tree),
                                changes[0][0] if changes else None, stored(old_tree), stored(new_tree)))
                last = None if guest else (id_, text, block, tree)
            kinds = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
                     pa.float64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * len(names), kinds)], names)

    result = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                                  "fingerprint string, edited_fingerprint string, near_edited double, "
                                  "near_next double, first_change int, tree binary, edited_tree binary")
    return result.withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
