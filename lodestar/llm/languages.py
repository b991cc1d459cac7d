"""Language identification in two steps: the family, then the language in it.

Both steps vote with one-versus-one linear support vector machines over
hashed byte n-grams. Closely related languages are told apart by machines that
saw only these languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.staging import held_out, small_batches, text_of
from lodestar.tables import read_table

UNKNOWN = "und"
FEATURES = 4096
SAMPLE_ROWS = 400  # labelled documents of each language
# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi ur bn mr ne pa gu si",
    "iranian": "fa ku ps tg",
    "dravidian": "ta te kn ml",
    "semitic": "ar he mt am",
    "sinitic": "zh yue wuu",
    "austronesian": "id ms jv tl mg",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class Machine(NamedTuple):
    first: str
    second: str
    weights: np.ndarray  # the last one is the constant; above 0 means ``first``


class LanguageModel(NamedTuple):
    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def features(text: str) -> np.ndarray:
    """Shares of hashed byte pairs and triples, square-rooted and of unit length."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    pairs = data[:-1] * np.uint32(257) + data[1:]
    triples = pairs[:-1] * np.uint32(263) + data[2:] + np.uint32(1 << 24)
    hashed = np.concatenate([pairs, triples]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.sqrt(np.bincount(hashed, minlength=FEATURES))
    return counts / np.linalg.norm(counts)


def fit_machine(first: str, second: str, rows: np.ndarray, is_first: np.ndarray, penalty: float = 1e-3,
                steps: int = 150) -> Machine:
    """A linear support vector machine with squared hinge loss, both classes weighing the same."""
    inputs, sign = np.column_stack([rows, np.ones(len(rows))]), np.where(is_first, 1.0, -1.0)
    share = np.where(is_first, 0.5 / max(1, is_first.sum()), 0.5 / max(1, (~is_first).sum()))
    weights = ahead = np.zeros(inputs.shape[1])
    for step in range(steps):  # accelerated gradient descent; rows have length sqrt(2)
        short = np.maximum(0, 1 - sign * (inputs @ ahead))
        new = ahead - (penalty * ahead - 2 * inputs.T @ (share * sign * short)) / (4 + penalty)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return Machine(first, second, weights)


def train(samples: list[tuple[str, str]]) -> LanguageModel:
    """Fit all machines on ``(text, language)`` pairs."""
    families: dict[str, list[str]] = {}
    for language in sorted({language for _, language in samples}):
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    rows = np.array([features(text) for text, _ in samples])
    languages = np.array([language for _, language in samples])
    family = np.array([FAMILY_OF.get(language, language) for language in languages])

    def machines(names: list[str], labels: np.ndarray) -> list[Machine]:
        return [fit_machine(a, b, rows[(labels == a) | (labels == b)], labels[(labels == a) | (labels == b)] == a)
                for a, b in combinations(names, 2)]

    return LanguageModel(families, machines(list(families), family),
                         {name: machines(members, languages) for name, members in families.items()})


def _vote(names: list[str], machines: list[Machine], row: np.ndarray) -> tuple[str, float]:
    """The name with most wins, then the largest margins, and its confidence."""
    wins, worst = dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
    for machine in machines:
        margin = float(row @ machine.weights[:-1] + machine.weights[-1])
        for name, own in ((machine.first, margin), (machine.second, -margin)):
            wins[name] += (own > 0) + np.tanh(own) / 1000
            worst[name] = min(worst[name], own)
    best = max(names, key=lambda name: wins[name])
    return best, float(1 / (1 + np.exp(-2 * np.clip(worst[best], -15, 15))))


def predict(text: str, model: LanguageModel) -> tuple[str, float]:
    """Language and score of a text; ``und`` with score 0 if it has no letter."""
    if not model.families or not has_letter(text):
        return UNKNOWN, 0.0
    row = features(text)
    family, family_score = _vote(list(model.families), model.between, row)
    language, score = _vote(model.families[family], model.within[family], row)
    return language, family_score * score


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    A null text is ``und``. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [predict(text or "", shared.value) for text in batch[text_col].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def learn_languages(docs: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Train on at most ``rows`` labelled documents of each language.

    Held-out rows, null labels and texts without a letter are left out.
    """
    place = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    chosen = (docs.filter(F.col(lang_col).isNotNull() & ~held_out(id_col)).select(id_col, lang_col)
              .withColumn("_place", place).filter(F.col("_place") <= rows).select(id_col))
    samples = (docs.join(F.broadcast(chosen), id_col, "left_semi").orderBy(id_col)
               .select(text_of(text_col), F.col(lang_col)).collect())
    return train([(text, language) for text, language in samples if language is not None and has_letter(text)])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
