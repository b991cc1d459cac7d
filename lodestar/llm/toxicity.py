"""Toxicity by compression distance.

Two zstandard dictionaries hold the same common words, and beside them the
word beginnings that set toxic texts apart, or those that set ordinary texts
apart. A window of a text that shrinks more with the toxic dictionary sounds
toxic. The savings over all windows become a probability by a small logistic
model, fitted on the same labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.staging import held_out, sampled, small_batches, text_of
from lodestar.tables import read_table

SAMPLE_ROWS = 1500  # labelled documents of each class
WINDOW_WORDS = 4
COMMON_WORDS = 1000
MIN_DIFFERENCE = 6.0  # standard errors between the classes
MAX_BEGINNINGS = 400
THRESHOLD = 0.3

_words = re.compile(r"[^\W\d_]+").findall


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray  # the last one is the constant


def _beginnings(text: str) -> set[str]:
    words = set(_words(text.lower()))
    return {f" {word[:n]}" for word in words for n in range(4, min(len(word), 11) + 1)} | {f" {w} " for w in words}


def _distinct(ranked: list[tuple[float, str]]) -> list[str]:
    """The best beginnings, without those that contain or extend a better one."""
    chosen: list[str] = []
    for _, term in sorted(ranked, key=lambda pair: (-round(pair[0], 3), -len(pair[1]), pair[1])):
        if len(chosen) == MAX_BEGINNINGS:
            break
        if not any(term.strip() in other or other.strip() in term for other in chosen):
            chosen.append(term)
    return chosen


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and ordinary text. The end is cheapest to refer to."""
    counts = [Counter(term for text in texts for term in _beginnings(text)) for texts in (toxic, ordinary)]
    sizes = [max(1, len(toxic)), max(1, len(ordinary))]

    def difference(term: str) -> float:
        a, b = counts[0][term], counts[1][term]
        share = (a + b) / sum(sizes)
        return (a / sizes[0] - b / sizes[1]) / math.sqrt(max(share * (1 - share), 1e-9) * sum(1 / n for n in sizes))

    ranked = [(difference(term), term) for term in set(counts[0]) | set(counts[1])
              if counts[0][term] + counts[1][term] >= 5]
    common = " ".join(word for word, _ in
                      Counter(w for text in ordinary for w in _words(text.lower())).most_common(COMMON_WORDS))
    sides = [_distinct([(sign * d, term) for d, term in ranked if sign * d >= MIN_DIFFERENCE]) for sign in (1, -1)]
    return tuple((common + "".join(reversed(side)) + " ").encode() for side in sides)


def _compressor(content: bytes):
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters(
        compression_level=3, min_match=4, strategy=zstandard.STRATEGY_LAZY2, write_content_size=False,
        write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    shared.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=how).compress


class Savings:
    """Features of a text: how much the toxic dictionary saves over its windows."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)

    def __call__(self, text: str) -> list[float]:
        words = _words(text.lower())
        windows = [f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS)]
        saved = np.array([len(self.ordinary(w)) - len(self.toxic(w)) for w in windows] or [0])
        return [saved.mean(), *((saved >= n).mean() for n in (2, 3, 4)),
                np.maximum(saved - 1, 0).sum() / math.sqrt(len(saved)), math.log(len(saved))]


def _probability(features: np.ndarray, model: ToxicityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip((features - model.means) / model.scales @ model.weights[:-1]
                                    + model.weights[-1], -30, 30)))


def train(samples: list[tuple[str, int]], class_rows: dict[int, int]) -> ToxicityModel:
    """Fit the dictionaries and thresholds on labelled texts.

    ``class_rows`` has the number of rows that each class stands for, so that
    the scores are probabilities among all labelled rows.
    """
    texts = [[text for text, label in samples if label == wanted] for wanted in (1, 0)]
    toxic, ordinary = train_dictionaries(*texts)
    savings = Savings(toxic, ordinary)
    rows = np.array([savings(text) for side in texts for text in side]).reshape(-1, 6)
    if not all(texts):  # one class only: nothing to tell apart
        return ToxicityModel(toxic, ordinary, np.zeros(6), np.ones(6), np.array([0.0] * 6 + [5.0 if texts[0] else -5.0]))
    labels = np.repeat([1.0, 0.0], [len(side) for side in texts])
    weight = np.repeat([class_rows[1] / len(texts[0]), class_rows[0] / len(texts[1])], [len(side) for side in texts])
    model = ToxicityModel(toxic, ordinary, rows.mean(0), rows.std(0) + 1e-6, np.zeros(7))
    inputs = np.column_stack([(rows - model.means) / model.scales, np.ones(len(rows))])
    weights = model.weights
    for _ in range(30):  # Newton steps of a lightly penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (weight * (p - labels)) + 0.1 * weights
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(7)
        weights = weights - np.linalg.solve(curve, slope)
    return model._replace(weights=weights)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score``: the probability that each whole text is toxic.

    Null, empty and wordless texts get the score of a text without savings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(shared.value.toxic, shared.value.ordinary)
        for batch in small_batches(batches):
            features = np.array([savings(text) for text in batch["text"].to_pylist()])
            if len(features):
                yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(_probability(features, shared.value))],
                                                 [id_col, "score"])

    rows = docs.select(id_col, text_of(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from ``SAMPLE_ROWS`` labelled ones of each class."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (read_table(spark, folder, "labels").filter(F.col("toxic").isin(0, 1) & ~held_out())
              .select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id"))
    class_rows = {0: 0, 1: 0} | {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chosen = sampled(labels.filter("toxic = 1"), "doc_id", SAMPLE_ROWS).unionAll(
        sampled(labels.filter("toxic = 0"), "doc_id", SAMPLE_ROWS))
    samples = docs.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select(text_of("text"), "toxic").collect()
    scored = score(docs, train([tuple(row) for row in samples], class_rows))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
