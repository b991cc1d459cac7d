"""Shared lines, conversation tries and conversation repair against brute force, on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lodestar.llm import conversation_repair, conversation_trie, conversations, line_dedup
from lodestar.llm.staging import staged

DOCS = "doc_id long, text string, row string, keep string, id string, doc long, place int, lines string"
TURNS = "conv_id long, turn long, role string, text string, depth string, block int"


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("share", [0.0001, 0.05])
@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_of_many_documents_go(spark, share, keep_first):
    chosen = random.Random(3)
    lines = ["Home", " home\t", "HOME", "É", "é", "", " ", "\x0b", "x" * 5000] + [f"line {i}" for i in range(40)]
    texts = ["\n".join(chosen.choices(lines, k=chosen.randrange(12))) for _ in range(60)] + [None, "", "\n\n", "home\nhome"]
    docs = spark.createDataFrame([(i, t, "a", "b", "c", 1, 2, "d") for i, t in enumerate(texts)], DOCS).repartition(3)
    thinned = line_dedup._thinned(docs, "doc_id", "text", min_documents=10, keep_first=keep_first, frequent_share=share)
    rows = {r["row"]["doc_id"]: r for r in thinned.collect()}

    found = Counter(key for text in texts for key in {line_key(line) for line in (text or "").split("\n")})
    first_seen = set()
    for i, text in enumerate(texts):
        own, kept = (text or "").split("\n"), []
        for line in own:
            key = line_key(line)
            repeated = key and found[key] >= 10
            if not repeated or (keep_first and key not in first_seen):
                kept.append(line)
            first_seen.add(key)
        assert (rows[i]["n_lines"], rows[i]["n_dropped"], rows[i]["kept"]) == (len(own), len(own) - len(kept), "\n".join(kept))
    assert 0 < sum(r["n_dropped"] for r in rows.values())


def test_thinned_documents_keep_their_columns_and_repeated_rows(spark):
    rows = [(None, "menu\nown words", "a", "b", "c", 1, 2, "d")] * 2 + [(7, f"menu\n{i}", "a", "b", "c", 1, 2, "d")
                                                                        for i in range(3)]
    docs = spark.createDataFrame(rows, DOCS)
    assert line_dedup.drop_repeated_lines(docs, min_documents=5).collect() == docs.collect()
    thinned = line_dedup.drop_repeated_lines(docs, min_documents=4)
    assert thinned.columns == docs.columns
    assert sorted(r["text"] for r in thinned.collect()) == ["0", "1", "2", "own words", "own words"]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


# Made-up turns: few texts, so that conversations share openings; some are null or repeated.
def made_up_turns(seed: int, count: int) -> list[tuple]:
    chosen = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for turn in range(chosen.choice([1, 2, 3, 4, 7, 20])):
            role = chosen.choice([None, "system"]) if chosen.random() < 0.1 else ("user", "assistant")[turn % 2]
            text = chosen.choice(["Yes.", "No", "", None, "So it is!", " \t"]) if chosen.random() < 0.7 else f"turn {turn}."
            number = None if chosen.random() < 0.05 else turn
            rows += [(conv_id, number, role, text, "x", 1)] * (2 if chosen.random() < 0.1 else 1)
    return rows


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Number, role and text of the turns of each conversation."""
    by_id = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        by_id[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {conv_id: [turn[1:] for turn in sorted(turns)] for conv_id, turns in by_id.items()}


@pytest.mark.parametrize("bucket", [3, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(conversations, "BUCKET", bucket)
    monkeypatch.setattr(conversation_trie, "IDS_A_CHUNK", bucket)
    rows = made_up_turns(5, 80) + [(None, 0, "user", "no conversation", "x", 1)]
    turns = staged(conversation_trie.turn_hashes(conversation_trie.ordered_turns(spark.createDataFrame(rows, TURNS))), "t")
    without_turns = spark.createDataFrame([(500, None, None, None, None)], turns.schema)
    got = {tuple(r) for r in conversation_trie.prefix_trie(turns.unionByName(without_turns)).collect()}

    members, ends = defaultdict(list), defaultdict(list)
    paths = {conv_id: tuple(t[1:] for t in own) for conv_id, own in in_order(rows).items() if conv_id is not None}
    for conv_id, path in sorted((paths | {500: ()}).items()):
        ends[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    assert got == {(own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path],
                    saved[path], hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path, own in members.items()}


def test_no_conversations_give_no_nodes_and_no_repairs(spark):
    empty = spark.createDataFrame([], TURNS)
    turns = conversation_trie.turn_hashes(conversation_trie.ordered_turns(empty))
    assert conversation_trie.prefix_trie(turns).count() == 0
    assert conversation_repair.repair_report(empty).count() == conversation_repair.repaired_turns(empty).count() == 0


def cheapest(turns: list[conversation_repair.Turn]) -> tuple[int, str]:
    """All costs and edits from each place and last role on, from the back; roles as "", "s", "u", "a"."""
    legal, due = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "s": (10, "II"), "u": (5, "I"), "a": (0, "")}
    for turn in reversed(turns):
        consumed = {}
        for last in legal:
            ways = [(2 + best[last][0], "D" + best[last][1])]
            if not turn.must_go:
                more = 5 * turn.broken_off
                ways.append((1 + more + best[due[last]][0], "R" + best[due[last]][1]))
                if turn.initial and turn.initial in legal[last]:
                    ways.append((more + best[turn.initial][0], "K" + best[turn.initial][1]))
            consumed[last] = min(ways)
        best = {last: min(consumed[last], (5 + consumed[due[last]][0], "I" + consumed[due[last]][1])) for last in legal}
    return best[""]


@pytest.mark.parametrize("block", [2, 100])
def test_search_finds_the_first_of_the_cheapest_edits(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    chosen = random.Random(9)
    for length in [0, 1, 2, 3, 4, 5, 6, 9, 14] * 60 + [300]:
        must_go, broken_off = [[chosen.random() < 0.15 for _ in range(length)] for _ in range(2)]
        turns = [conversation_repair.Turn(chosen.choice(["u", "a", "u", "a", "s", "x", ""]), gone, broken and not gone)
                 for gone, broken in zip(must_go, broken_off)]
        assert conversation_repair.cheapest_edits(turns) == cheapest(turns)


def test_repaired_conversations_are_sound_and_match_their_report(spark):
    rows = made_up_turns(8, 60)
    frame = spark.createDataFrame(rows, TURNS).repartition(4)
    report = {r["conv_id"]: r for r in conversation_repair.repair_report(frame).collect()}
    repaired = defaultdict(list)
    for r in conversation_repair.repaired_turns(frame).orderBy("conv_id", "place").collect():
        repaired[r["conv_id"]].append((r["role"], r["text"], r["edit"]))
    for conv_id, own in in_order(rows).items():
        row, seen, faults, turns = report[conv_id], set(), Counter(), []
        for _, role, text in own:
            content = text.strip()
            fault = ("blank" if not content else "duplicate" if (role, text) in seen
                     else "truncated" if content[-1] not in ".!?" else "none")
            seen.add((role, text))
            faults[fault] += 1
            turns.append(conversation_repair.Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        numbers = {turn for turn, _, _ in own if turn is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults[f] for f in ("blank", "duplicate", "truncated")]
        assert (row["cost"], row["audit"]) == cheapest(turns)
        result = repaired[conv_id]
        roles = [role for role, _, _ in result]
        spoken = roles[1:] if roles[:1] == ["system"] else roles
        assert spoken == ["user", "assistant"] * (len(spoken) // 2) and (spoken or not roles)
        lines = "\n".join(f"{role}:{text}" for role, text, _ in result)
        assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["audit"].replace("D", "") == "".join(edit for *_, edit in result)
