"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Patterns propose spans. Card numbers must pass the Luhn test and bank account
numbers the mod-97 test. Every span carries a score from its kind's prior, its
checksum and words shortly before it; kinds that look like ordinary numbers
count only when such a word lifts them over the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import spans as S
from lodestar.llm.staging import text_of
from lodestar.tables import read_table

# Runs are matched possessively, from their first character or from where the
# last match ended, so long runs cost linear time and no stack.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Stricter forms, for numbers that stand side by side and so match as one above.
CARD_ALONE = r"(?<![0-9])[0-9]{4}(?:([\x20-]?)[0-9]{4})(?:\1[0-9]{4}){2}(?![0-9])"
PHONE_ALONE = r"\+[0-9]{1,3}\x20?\([0-9]{2,4}\)\x20?[0-9]{3}[\x20-]?[0-9]{4}(?![0-9])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

PRIORS = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": "e-?mail|contact|write to",
    "ip": "ip|address|host|server",
    "card": "card|visa|mastercard|credit|debit",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank",
    "national_id": "ssn|social security|tax id|national id",
}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
THRESHOLD = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda acc, v: acc + v - F.when(v > 9, 9).otherwise(0))
    return total % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 checksum."""
    turned = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(
        c.rlike("[0-9]"), (acc * 10 + c.cast("int")) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97)) == 1


def _small_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        "^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def personal_spans(text: Column, parts: Column) -> tuple[Column, Column]:
    """The spans of the four base kinds, and further ones that may touch them.

    Both are arrays of ``start, rank, end, kind, score`` in order. ``parts`` are
    the text's chunks.
    """
    def scored(kind: str, rank: int, found: Column, keep) -> Column:
        near = rf"(?i)\b({CONTEXT_WORDS[kind]})\b"

        def score(s: Column) -> Column:
            begin = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
            before = S.piece(parts, begin, s["start"])
            return F.least(F.lit(PRIORS[kind]) + F.when(before.rlike(near), CONTEXT_GAIN).otherwise(0.0), F.lit(1.0))

        return S.labelled(F.filter(found, keep), kind, rank, score)

    def n_digits(s: Column) -> Column:
        return F.char_length(_digits(s["value"]))

    def is_card(s: Column) -> Column:
        return n_digits(s).between(14, 19) & passes_luhn(_digits(s["value"]))

    base = S.in_order([
        scored("email", 0, S.find_spans(text, EMAIL), lambda s: F.lit(True)),
        scored("ip", 1, S.find_spans(text, IP), lambda s: _small_parts(s["value"])),
        scored("card", 2, S.find_spans(text, CARD), is_card),
        scored("phone", 3, S.find_spans(text, PHONE), lambda s: n_digits(s).between(10, 15)),
    ])
    more = S.in_order([
        scored("card", 2, S.find_spans(text, CARD_ALONE), is_card),
        scored("phone", 3, S.find_spans(text, PHONE_ALONE), lambda s: n_digits(s).between(10, 15)),
        scored("iban", 4, S.find_spans(text, IBAN),
               lambda s: passes_mod97(F.replace(s["value"], F.lit(" "), F.lit("")))),
        scored("national_id", 5, S.find_spans(text, NATIONAL_ID), lambda s: F.lit(True)),
    ])
    return base, F.filter(more, lambda s: s["score"] >= THRESHOLD)


def _found(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` (all columns), ``text``, ``base_spans`` and ``spans``."""
    text = F.col("text")
    parts = F.when(text.rlike("[0-9@]"), S.chunks(text)).otherwise(F.array().cast("array<string>"))
    base, more = personal_spans(text, F.col("parts"))
    return (docs.select(F.struct("*").alias("row"), text_of(text_col).alias("text")).withColumn("parts", parts)
            .select("row", "text", base.alias("base_spans"), more.alias("more"))
            .select("row", "text", "base_spans", S.in_order([F.col("base_spans"), S.outside(F.col("more"), F.col("base_spans"))])
                    .alias("spans")))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` (all of them) to every row, repeated rows included.

    A null or empty text has no spans. Existing columns of these names are
    replaced.
    """
    others = [c for c in docs.columns if c not in ("base_spans", "spans")]
    return _found(docs, text_col).select(*(F.col("row")[c].alias(c) for c in others), "base_spans", "spans")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data replaced by its kind.

    Null texts stay null.
    """
    original = F.col("row")[text_col]
    clean = F.when(original.isNotNull(), S.replaced(F.col("text"), F.col("spans")))
    return _found(docs, text_col).select(*((clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[S.count_kind(F.col("base_spans"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(S.written(F.col("base_spans")), 256).alias("base_sha256"), S.written(F.col("spans")).alias("spans"))
