"""Byte-pair encoding and decoding of whole texts by a published rank file.

A text is split into words by the file's pattern. Each distinct word is encoded
once per task: its bytes are folded together by the lowest-ranked neighbouring
pair until no pair has a rank. Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.staging import small_batches, text_of
from lodestar.tables import read_table

# White space is spelled out as the Unicode property, which the tokenizer means by it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED_WORDS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte string to rank, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word. Equal ranks merge from the left."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 1))  # end of the part that begins here; 0: no part begins here
    before = list(range(-1, size))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, first, end = heapq.heappop(heap)
        second = ends[first]
        if not second or second == size or ends[second] != end:
            continue
        ends[first], ends[second], before[end] = end, 0, first
        for left, right in ((before[first], first), (first, end)):
            if left >= 0 and right < size and (rank := ranks.get(word[left:ends[right]])) is not None:
                heapq.heappush(heap, (rank, left, ends[right]))
    return [ranks[word[i:end]] for i, end in enumerate(ends) if end]


class WordIds(dict):
    """Little-endian 32-bit ids of words, computed on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = np.array(merge_word(word.encode(), self.ranks), "<u4").tobytes()
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the ids of every text as little-endian 32-bit integers.

    A null or empty text has no ids. Other columns are ignored. The rank table
    has a fixed size and is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, words = WordIds(shared.value), regex.compile(SPLIT_PATTERN).findall
        for batch in small_batches(batches):
            ids = [b"".join(map(word_ids.__getitem__, words(text))) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(ids, pa.binary())], [id_col, "ids"])

    rows = docs.select(id_col, text_of(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, to every row."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.__getitem__
        for batch in small_batches(batches):
            decoded = [None if ids is None else b"".join(map(pieces, np.frombuffer(ids, "<u4").tolist()))
                       for ids in batch[ids_col].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def document_byte_pairs(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document, and what they decode to, as digests."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
