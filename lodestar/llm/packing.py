"""Packing tokenised documents into training sequences by concatenate and cut.

All documents form one long row of tokens. Every task first numbers its own
tokens; the totals of the tasks, summed in order, turn these numbers into
places in the whole row. Sequences are fixed windows over it, and a document
that crosses a window's edge is cut there. Only the last sequence is not full.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm.staging import small_batches, staged, text_of
from lodestar.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
REMEMBERED_WORDS = 400_000

_european = re.compile("[!-\u052f\u1e00-\u206f]+").fullmatch


def split_words(text: str) -> list[str]:
    """Runs without Unicode white space, at which the tokenizer ends every token.

    ``str.split`` also splits at four control characters that are no white
    space; texts with one of them are split by a pattern.
    """
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return re.findall(r"(?:\S|[\x1c-\x1f])+", text)
    return text.split()


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class WordMerges(NamedTuple):
    """A tokenizer's merges as ranks of byte strings, in which a zero byte ends a word part."""

    ranks: dict[bytes, int]
    ids: np.ndarray  # the vocabulary's id for each rank
    part: str  # the pattern of word parts


def read_merges(tokenizer_json: str) -> WordMerges:
    """Turn a word-end tokenizer's merge list into ranks that a plain byte-pair encoder can follow.

    That encoder joins any neighbours that form a ranked string, the tokenizer
    only the pair it has learned. Both agree as long as every ranked string is
    what its own bytes merge to, so strings that never form are left out.
    """
    tokenizer = json.loads(tokenizer_json)
    vocabulary, suffix = tokenizer["model"]["vocab"], tokenizer["model"]["end_of_word_suffix"]
    letters = byte_letters()

    def as_bytes(token: str) -> bytes:
        ends = token.endswith(suffix)
        return bytes(letters[c] for c in token.removesuffix(suffix)) + b"\0" * ends

    single = {bytes([byte]): vocabulary[letter] for letter, byte in letters.items()}
    last = {bytes([byte, 0]): vocabulary[letter + suffix] for letter, byte in letters.items() if byte}
    pairs = {(key[:1], b"\0"): i for i, key in enumerate(last)}
    for left, right in tokenizer["model"]["merges"]:
        pairs.setdefault((as_bytes(left), as_bytes(right)), len(pairs))

    def forms(token: bytes) -> bool:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((pairs.get(pair, len(pairs)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(pairs):
                return False
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return True

    ids = single | last
    for left, right in tokenizer["model"]["merges"]:
        if forms(as_bytes(left) + as_bytes(right)):
            ids.setdefault(as_bytes(left) + as_bytes(right), vocabulary[left + right])
    part = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    return WordMerges({token: rank for rank, token in enumerate(ids)}, np.array(list(ids.values()), "<u4"), part)


class WordTokens:
    """Little-endian 32-bit ids of distinct words, as bytes.

    Words of European letters and punctuation, whose properties are the same in
    every edition of Unicode in use, are encoded all at once by their merges;
    the tokenizer itself takes the others.
    """

    def __init__(self, tokenizer_json: str, merges: WordMerges):
        self.known: dict[str, bytes] = {}
        self.tokenizer_json, self.ids = tokenizer_json, merges.ids
        self.mark_parts = partial(regex.compile(merges.part).sub, "\\g<0>\0")
        self.encoder = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=merges.ranks,
                                         special_tokens={})
        self.between = merges.ranks[b"\n"]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = words.difference(self.known)
        plain = list(filter(_european, new))
        if plain:
            # A capital sigma has one small form here, wherever it stands.
            text = unicodedata.normalize("NFC", "\n".join(plain)).replace("Σ", "σ").lower()
            ranks = np.array(self.encoder.encode_ordinary(self.mark_parts(text)), np.uint32)
            ids = self.ids[ranks].tobytes()
            ends = [*(4 * np.flatnonzero(ranks == self.between)).tolist(), len(ids)]
            self.known.update(zip(plain, (ids[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends))))
        rest = list(new.difference(plain))
        if rest:
            for word, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
                self.known[word] = np.array(coded.ids, "<u4").tobytes()


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
             end_id: int = END_ID) -> DataFrame:
    """``id, part, first, ids``: each text's ids and their place in the task's row.

    ``ids`` are little-endian 32-bit integers, closed by ``end_id``; a null or
    empty text has that id alone. Repeated rows are tokenised like any others.
    The tokenizer must be a byte-level one with word-end tokens that lower-cases
    texts; distinct words are encoded once per task.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, read_merges(tokenizer_json)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_to_ids, place = WordTokens(*shared.value), 0
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        for batch in small_batches(batches, 128):
            texts = [split_words(text) for text in batch["text"].to_pylist()]
            words_to_ids.learn(set().union(*texts))
            ids = [b"".join(map(words_to_ids.known.__getitem__, words)) + end for words in texts]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            first = place + np.cumsum(sizes) - sizes
            place += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(first), pa.array(ids, pa.binary())],
                ["id", "part", "first", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, part int, first long, ids binary")


def pack(tokens: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut tokenised texts into the pieces that fill the sequences.

    ``tokens`` is a stored result of ``tokenize``. Returns ``id, start, ids,
    doc_tokens, sequence_id, offset`` per piece: ``start`` counts the
    document's ids before the piece, ``offset`` its place in the sequence. An
    empty table gives an empty result.
    """
    # One row per task of the first pass.
    totals = tokens.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(offsets), "part").select("id", (F.col("first") + F.col("before")).alias("first"),
                                                              "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 128):
            columns: list[list] = [[], [], [], [], [], []]
            for id_, first, ids in zip(*(batch[c].to_pylist() for c in ("id", "first", "ids"))):
                size, start = len(ids) // 4, 0
                while start < size:
                    sequence, offset = divmod(first + start, sequence_tokens)
                    stop = min(size, start + sequence_tokens - offset)
                    for column, value in zip(columns, (id_, start, ids[4 * start:4 * stop], size, sequence, offset)):
                        column.append(value)
                    start = stop
            kinds = [batch.schema.field("id").type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, f"id {tokens.schema['id'].dataType.simpleString()}, start long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all ``docs``, with the checksum of their ids in place of the ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(staged(tokenize(docs, tokenizer_file), "tokens"))
    return pieces.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed(read_table(spark, folder, "documents"))
