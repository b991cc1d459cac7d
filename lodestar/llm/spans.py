"""Finding, ordering and replacing character spans with built-in functions only.

Spans count code points; ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_TYPE = "array<struct<start:int,end:int,value:string>>"
BLOCK = 64
CHUNK_CHARS = 1024


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(numbers: Column, plus: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """Running totals of an array under ``plus``, such as a sum or a maximum.

    An array grows by being copied, so totals are taken in blocks, and then
    those of the blocks in the same way: the time grows with the array's length.
    """
    def extended(totals: Column, x: Column) -> Column:
        following = F.when(F.size(totals) > 0, plus(F.element_at(totals, -1), x)).otherwise(x)
        return F.concat(totals, F.array(following))

    none = F.array().cast("array<int>")
    if not levels:
        return F.aggregate(numbers, none, extended)

    def joined(blocks: Column) -> Column:
        ends = running(F.transform(blocks, lambda block: F.element_at(block, -1)), plus, levels - 1)
        return bound(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, k: F.when(k == 0, block).otherwise(
            F.transform(block, lambda x: plus(F.get(ends, k - 1), x))))))

    def in_blocks(values: Column) -> Column:
        numbered = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbered, lambda k: F.aggregate(F.slice(values, k * BLOCK + 1, BLOCK), none, extended))
        return F.when(F.size(values) > 0, bound(blocks, joined)).otherwise(none)

    return bound(numbers, in_blocks)


def chunks(text: Column) -> Column:
    """The text in chunks, from which ``piece`` can cut without reading it from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))


def piece(parts: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of a text given as its ``chunks``."""
    first = F.floor(start / CHUNK_CHARS).cast("int")
    some = F.slice(parts, first + 1, F.floor(end / CHUNK_CHARS).cast("int") - first + 1)
    return F.when(end > start, F.substring(F.array_join(some, ""), start - first * CHUNK_CHARS + 1, end - start)).otherwise("")


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` with their places.

    The pieces between the matches, and the matches themselves, add up to the
    places. Texts without a match are scanned once.
    """
    def placed(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        ends = running(F.zip_with(gaps, matches, lambda g, m: F.char_length(g) + F.char_length(m)), Column.__add__)
        return F.zip_with(matches, ends, lambda m, end: F.struct(
            (end - F.char_length(m)).alias("start"), end.alias("end"), m.alias("value")))

    return F.when(text.rlike(pattern), bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)) \
            .otherwise(F.array().cast(MATCH_TYPE))


def labelled(spans: Column, kind: str, rank: int, score) -> Column:
    """Spans as ``start, rank, end, kind, score``: the order in which arrays sort."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), (score(s) if callable(score) else F.lit(float(score))).alias("score")))


def in_order(groups: Sequence[Column]) -> Column:
    """Spans of all kinds by start, then by the kind's rank."""
    return F.array_sort(F.concat(*groups))


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def outside(spans: Column, others: Column) -> Column:
    """The ``spans`` that touch none of the ``others``.

    In one order by start, a span is free if no other before it ends after its
    start and the next other starts at its end or later.
    """
    far = 2**31 - 1
    both = F.array_sort(F.concat(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(0).alias("other"), s.alias("s"))),
                                 F.transform(others, lambda s: F.struct(s["start"].alias("start"), F.lit(1).alias("other"), s.alias("s")))))

    def free(both: Column) -> Column:
        last_end = running(F.transform(both, lambda x: F.when(x["other"] == 1, x["s"]["end"]).otherwise(0)), F.greatest)
        next_start = F.reverse(running(F.reverse(F.transform(
            both, lambda x: F.when(x["other"] == 1, x["start"]).otherwise(far))), F.least))
        checked = F.zip_with(F.zip_with(both, last_end, lambda x, end: F.struct(x["s"].alias("s"), x["other"].alias("other"),
                                                                                end.alias("last_end"))),
                             next_start, lambda x, start: F.struct(x["s"].alias("s"), (
                                 (x["other"] == 0) & (x["last_end"] <= x["s"]["start"]) & (start >= x["s"]["end"])).alias("free")))
        return F.transform(F.filter(checked, lambda x: x["free"]), lambda x: x["s"])

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(both, free)).otherwise(spans)


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets.

    ``spans`` are in order; where spans overlap, one mark stands for them all.
    """
    def marked(given: Column) -> Column:
        parts, ends = given["parts"], given["ends"]

        def mark(s: Column, i: Column) -> Column:
            done = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(s["start"] >= done, F.concat(piece(parts, done, s["start"]), F.lit("<"), s["kind"], F.lit(">"))) \
                    .otherwise("")

        rest = piece(parts, F.element_at(ends, -1), F.char_length(text))
        return F.concat(F.array_join(F.transform(given["spans"], mark), ""), rest)

    given = bound(spans, lambda s: F.struct(s.alias("spans"), chunks(text).alias("parts"), running(
        F.transform(s, lambda x: x["end"]), F.greatest).alias("ends")))
    return F.when(F.size(spans) > 0, bound(given, marked)).otherwise(text)
