"""Secrets in texts: fixed patterns, and strings that look drawn at random.

Two character Markov models are trained from labelled strings, one on secrets
and one on ordinary words. Long tokens whose log-likelihood ratio between the
two is high are reported beside the matches of the fixed patterns.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import spans as S
from lodestar.llm.staging import sampled, text_of
from lodestar.tables import read_table

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
          r"([A-Za-z0-9+/_.=-]++)")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_-]{3,}+"

ALPHABET = string.ascii_letters + string.digits
STATES = len(ALPHABET) + 1  # state 0 stands for every other character
SAMPLE_ROWS = 5000
MIN_LOG_RATIO = 12.0


def base_spans(text: Column) -> Column:
    """Assigned values of 6 characters or more, access keys and long hex runs."""
    def long_value(s: Column) -> Column:
        return F.char_length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6

    return S.in_order([
        S.labelled(F.filter(S.find_spans(text, ASSIGN), long_value), "assign", 0, 1.0),
        S.labelled(S.find_spans(text, ACCESS), "access", 1, 1.0),
        S.labelled(S.find_spans(text, HEX), "hex", 2, 1.0)])


def _states(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``value, is_secret``: what the fixed patterns find, and ordinary words."""
    text = text_of(text_col)
    secrets = F.flatten(F.array(
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)),
        F.regexp_extract_all(text, F.lit(HEX), F.lit(0))))
    words = F.regexp_extract_all(F.regexp_replace(text, f"{ASSIGN}|{ACCESS}|{HEX}", " "), F.lit(WORD), F.lit(0))
    return (docs.select(F.explode(secrets).alias("value"), F.lit(True).alias("is_secret"))
            .unionAll(docs.select(F.explode(words), F.lit(False))))


def train_log_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from ``value, is_secret``.

    The list has one entry for each pair of states, a fixed number. Pairs that
    neither class shows are neutral, as are all pairs of an empty sample.
    """
    values = samples.groupBy("value", "is_secret").count()
    states = _states(F.col("value"))
    pairs = F.zip_with(F.slice(states, 1, F.size(states) - 1), F.slice(states, 2, F.size(states)),
                       lambda a, b: a * STATES + b)
    counted = (values.filter(F.char_length("value") > 1).select("is_secret", "count", F.explode(pairs).alias("pair"))
               .groupBy("pair").pivot("is_secret", [True, False]).sum("count").na.fill(0).collect())
    # Secrets are rare in any sample; smoothing lets them use any character.
    secret, plain = [1.0] * STATES ** 2, [0.5] * STATES ** 2
    for row in counted:
        secret[row["pair"]] += row["true"]
        plain[row["pair"]] += row["false"]
    ratios = []
    for first in range(0, STATES ** 2, STATES):
        s, p = secret[first:first + STATES], plain[first:first + STATES]
        ratios += [math.log(a / sum(s)) - math.log(b / sum(p)) for a, b in zip(s, p)]
    return ratios


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier the secret model makes ``value`` than the ordinary one."""
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(_states(value), start, lambda state, c: F.struct(
        c.alias("last"),
        F.when(state["last"] < 0, 0.0).otherwise(state["sum"] + F.element_at(table, state["last"] * STATES + c + 1))
        .alias("sum")), lambda state: state["sum"])


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text",
                 min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (with kind ``random``) to every row, repeated rows included.

    A null or empty text has no spans. Existing columns of these names are
    replaced.
    """
    text = F.col("text")
    random = F.filter(S.labelled(S.find_spans(text, TOKEN), "random", 3, lambda s: log_ratio(s["value"], ratios)),
                      lambda s: s["score"] >= min_log_ratio)
    others = [c for c in docs.columns if c not in ("base_spans", "spans")]
    return (docs.select(F.struct("*").alias("row"), text_of(text_col).alias("text"))
            .select("row", base_spans(text).alias("base_spans"), random.alias("random"))
            .select(*(F.col("row")[c].alias(c) for c in others), "base_spans",
                    S.in_order([F.col("base_spans"), S.outside(F.col("random"), F.col("base_spans"))]).alias("spans")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document.

    The models learn from the strings of ``SAMPLE_ROWS`` documents.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chosen = docs.join(F.broadcast(sampled(docs.select("doc_id"), "doc_id", SAMPLE_ROWS)), "doc_id", "left_semi")
    found = find_secrets(docs, train_log_ratios(labelled_strings(chosen)))
    return found.select(
        "doc_id", *[S.count_kind(F.col("base_spans"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(S.written(F.col("base_spans")), 256).alias("base_sha256"), S.written(F.col("spans")).alias("spans"))
