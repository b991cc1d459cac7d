"""Audit and cheapest repair of conversations whose turns are damaged.

A sound conversation has an optional system turn and then user and assistant in
turns, ending with the assistant. Edits bring a conversation into that form:

* ``D`` deletes a turn (cost 2); blank turns and repeats have to go,
* ``I`` inserts an empty user or assistant turn (cost 5),
* ``K`` keeps a turn, ``R`` gives it the role that is due (cost 1); either
  costs 5 more if the turn breaks off without an end of sentence.

The cheapest edits are found by iterative-deepening A*: a depth-first search
tries edits in alphabetical order within a cost bound that rises until a path
fits, and remembers the states from which a budget was not enough. The first
path found is the cheapest, and of those the first by alphabet. Conversations
longer than ``BLOCK`` turns are searched block by block from the back, so time
grows with their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.staging import small_batches

BLOCK = 100
WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5

# States of a conversation by its last turn, and what each role's initial leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = {"su", "ua", "au"}
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Inserts that complete a conversation after its last turn.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

TURN_COLUMNS = ["conv_id long", "place long", "edit string", "role string", "text string"]
REPORT_COLUMNS = ["conv_id long", "gaps long", "blank long", "duplicate long", "truncated long", "illegal long",
                  "cost long", "audit string", "repaired_sha256 string"]


@dataclass
class Turn:
    """What the search needs to know of a turn."""
    initial: str
    must_go: bool = False
    broken_off: bool = False


def _least_costs(turns: list[Turn]) -> list[int]:
    """A lower bound of the cost from each turn on, whatever came before it.

    It adds up what single turns cost at least, and 1 for two neighbours of
    which one has to change because their roles can't follow each other.
    """
    least = [0] * (len(turns) + 1)
    after = None  # the next turn that need not go
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        own = DELETE if turn.must_go or turn.broken_off else REROLE if turn.initial not in ("s", "u", "a") else 0
        least[i] = own + least[i + 1]
        if not turn.must_go:
            if after and not own and turn.initial + turns[after].initial not in LEGAL_PAIRS:
                between = DELETE * (after - i - 1)
                least[i] = max(least[i], REROLE + between + least[after + 1])
            after = i
    return least


def _search(turns: list[Turn], entry: int, exits: dict[int, int]) -> tuple[int, str, int]:
    """Cost, edits and last state of the best path over ``turns``; ``exits`` is the cost still to come by last state."""
    least, last = _least_costs(turns), min(exits.values())
    failed: dict[tuple[int, int], int] = {}
    lacking = 0

    def extend(i: int, state: int, budget: int) -> tuple[str, int] | None:
        nonlocal lacking
        wanted = exits[state] if i == len(turns) else least[i] + last
        if wanted > budget:
            lacking = min(lacking, wanted - budget)
            return None
        if i == len(turns):
            return "", state
        if failed.get((i, state), -1) >= budget:
            return None
        turn, due = turns[i], DUE[state]
        steps = [("D", i + 1, state, DELETE), ("I", i, due, INSERT)]
        if not turn.must_go:
            more = BROKEN_OFF if turn.broken_off else 0
            if (state, turn.initial) in FOLLOWS:
                steps.append(("K", i + 1, FOLLOWS[state, turn.initial], more))
            steps.append(("R", i + 1, due, REROLE + more))
        for edit, following, new_state, cost in steps:
            if rest := extend(following, new_state, budget - cost):
                return edit + rest[0], rest[1]
        failed[i, state] = budget
        return None

    bound = least[0] + last
    while True:
        failed.clear()
        lacking = 1 << 60
        if found := extend(0, entry, bound):
            return bound, *found
        bound += lacking


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits, the first by alphabet among equals."""
    exits = {state: INSERT * len(ending) for state, ending in ENDINGS.items()}
    paths = []
    for start in reversed(range(0, len(turns), BLOCK)):
        block = turns[start:start + BLOCK]
        found = {state: _search(block, state, exits) for state in (ENDINGS if start else [START])}
        exits = {state: cost for state, (cost, _, _) in found.items()}
        paths.append(found)
    state, edits = START, []
    for found in reversed(paths):
        _, letters, state = found[state]
        edits.append(letters)
    return exits[START], "".join(edits) + ENDINGS[state]


@dataclass
class Audit:
    """Faults of one conversation, gathered turn by turn in order."""
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    numbers: int = 0
    first: int | None = None
    number: int | None = None
    turns: list[Turn] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)

    def add(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.number:
            self.first = number if self.first is None else self.first
            self.number, self.numbers = number, self.numbers + 1
        if self.turns and self.turns[-1].initial + role[:1] not in LEGAL_PAIRS:
            self.illegal += 1
        content = text.strip(WHITE_SPACE)
        key = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()[:16]
        blank, duplicate = not content, key in self.seen
        broken_off = not (blank or duplicate) and content[-1] not in ".!?"
        self.seen.add(key)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += broken_off
        self.turns.append(Turn(role[:1], blank or duplicate, broken_off))

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.number - self.first + 1 - self.numbers


def _edited(rows: Iterator[tuple], edits: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every turn that the repaired conversation has."""
    state = START
    for edit in edits:
        role, text = next(rows)[3:] if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = FOLLOWS[state, role[:1]] if edit == "K" else DUE[state]
        yield edit, role if edit == "K" else ROLES[state], text


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Audit, int, str, Iterator]]:
    """Each conversation of a sorted stream with its audit, cost and edits, and its repaired turns still to be read."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in small_batches(batches))
    for conv_id, own in groupby(rows, itemgetter(0)):
        audit, passes = Audit(), groupby(own, itemgetter(1))
        for _, _, number, role, text in next(passes)[1]:
            audit.add(number, role, text)
        cost, edits = cheapest_edits(audit.turns)
        yield conv_id, audit, cost, edits, _edited(next(passes)[1], edits)


def _in_batches(rows: Iterator[tuple], columns: list[str], size: int = 512) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(column.split() for column in columns))
    fields = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in zip(names, kinds)])
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), fields)], schema=fields)


def _two_passes(conversations: DataFrame) -> DataFrame:
    """Every conversation twice in a row in one task: once to judge it, once to edit it.

    So a task never holds a conversation's texts, only some 200 bytes a turn.
    """
    return (conversations.filter("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("pass"),
                    F.col("turn").cast("long").alias("turn"),
                    *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
            .repartition("conv_id").sortWithinPartitions("conv_id", "pass", "turn", "role", "text"))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, place, edit, role, text``.

    Turns are read by ``turn`` (null first), then role and text; null roles and
    texts count as empty, and repeated rows as repeated turns. Rows without a
    ``conv_id`` are left out. A conversation may lose all its turns. An empty
    table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, place, *turn) for conv_id, *_, turns in _repairs(batches) for place, turn in enumerate(turns))
        return _in_batches(rows, TURN_COLUMNS)

    return _two_passes(conversations).mapInArrow(run, ", ".join(TURN_COLUMNS))


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a checksum of the result.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` neighbours whose roles can't follow each other.
    ``repaired_sha256`` is over the repaired ``role:text`` lines. Rows are read
    as by ``repaired_turns``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(map(_report, _repairs(batches)), REPORT_COLUMNS)

    return _two_passes(conversations).mapInArrow(run, ", ".join(REPORT_COLUMNS))


def _report(repair: tuple) -> tuple:
    conv_id, audit, cost, edits, turns = repair
    digest = hashlib.sha256()
    for place, (_, role, text) in enumerate(turns):
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    return (conv_id, audit.gaps, audit.blank, audit.duplicate, audit.truncated, audit.illegal, cost, edits,
            digest.hexdigest())
