"""Trees and forests against a brute-force recursive builder and the stated rules."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from lodestar.operators import label_stats
from lodestar.plans import specimens


def _entropy(counts: Counter) -> float:
    n = sum(counts.values())
    return -sum((c / n) * math.log2(c / n) for c in counts.values() if c) if n else 0.0


def brute_tree(rows, max_depth=None):
    """Recursive brute-force builder over ``(label, attrs, weight)`` rows."""
    nodes = []

    def build(part, path, depth):
        counts = Counter()
        for label, _, w in part:
            counts[label] += w
        n = sum(counts.values())
        pred = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        node = {"node": path, "attr": None, "val": None, "gain": None, "prediction": pred, "n": n}
        nodes.append(node)
        if max_depth is not None and depth >= max_depth:
            return
        h = _entropy(counts)
        best = None
        n_attrs = len(part[0][1])
        for i in range(n_attrs):
            for v in sorted({r[1][i] for r in part}, key=lambda s: s.encode("utf-8")):
                left = Counter()
                right = Counter()
                for label, attrs, w in part:
                    (left if attrs[i] == v else right)[label] += w
                nl, nr = sum(left.values()), sum(right.values())
                gain = h - (nl * _entropy(left) + nr * _entropy(right)) / n
                key = (-round(gain, 12), i, v.encode("utf-8"))
                if round(gain, 12) > 0 and (best is None or key < best[0]):
                    best = (key, i, v, gain)
        if best is None:
            return
        _, i, v, gain = best
        node.update(attr=i, val=v, gain=gain)
        build([r for r in part if r[1][i] == v], path + "L", depth + 1)
        build([r for r in part if r[1][i] != v], path + "R", depth + 1)

    build(rows, "", 0)
    return nodes


def _brute_table(nodes):
    return sorted(((0, n["node"], n["attr"], n["val"],
                    None if n["gain"] is None else round(n["gain"], 6), n["prediction"], n["n"])
                   for n in nodes), key=repr)


# Made-up specimens for the tests: three labels, '?' and an upper-case value,
# repeated vectors with both labels, and a value that appears only once.
ODD_ROWS = [
    ("e", ["a", "x", "?"]), ("e", ["a", "x", "?"]), ("p", ["a", "x", "?"]),
    ("p", ["b", "y", "q"]), ("p", ["b", "Y", "q"]), ("k", ["?", "y", "q"]),
    ("k", ["?", "x", "r"]), ("e", ["b", "x", "r"]), ("k", ["a", "y", "r"]),
    ("e", ["?", "z", "?"]),
]


def _records(spark, rows):
    return spark.createDataFrame([(lab, attrs) for lab, attrs in rows], "label string, attributes array<string>")


def _predicted(nodes, attributes):
    at, path = {n["node"]: n for n in nodes}, ""
    while at[path]["attr"] is not None:
        path += "L" if attributes[at[path]["attr"]] == at[path]["val"] else "R"
    return at[path]["prediction"]


def test_depth_is_chosen_by_cross_validation(spark, tiny_tables):
    train, test = (specimens.specimen_rows(spark, tiny_tables, (split,)).orderBy("specimen_id").limit(150)
                   for split in ("train", "test"))
    rows = [(r["specimen_id"] % 5, r["label"], tuple(r["attributes"])) for r in train.collect()]
    correct = []
    for depth in range(4):
        trees = [brute_tree([(lab, a, 1) for fold, lab, a in rows if fold != k], depth) for k in range(5)]
        correct.append(sum(_predicted(trees[fold], a) == lab for fold, lab, a in rows))
    best = correct.index(max(correct))
    tree = brute_tree([(lab, a, 1) for _, lab, a in rows], best)
    unseen = test.collect()
    accuracy = sum(_predicted(tree, r["attributes"]) == r["label"] for r in unseen) / len(unseen)
    got = [tuple(r) for r in specimens.select_depth(train, test, range(4)).orderBy("max_depth").collect()]
    assert got == [(k, n, n / len(rows), k == best, pytest.approx(accuracy) if k == best else None)
                   for k, n in enumerate(correct)]


def test_depth_selection_without_enough_rows(spark):
    rows = spark.createDataFrame([(5, "e", ["a"]), (10, "p", ["b"])], "specimen_id long, label string, "
                                                                      "attributes array<string>")
    # All rows share a fold, so no tree can vote on them; the full tree still exists.
    got = specimens.select_depth(rows, rows, range(2)).orderBy("max_depth").collect()
    assert [tuple(r) for r in got] == [(0, 0, 0.0, True, 0.5), (1, 0, 0.0, False, None)]
    none = specimens.select_depth(rows.limit(0), rows, range(2)).orderBy("max_depth").collect()
    assert [tuple(r) for r in none] == [(0, 0, None, True, None), (1, 0, None, False, None)]


def test_entropy_examples(spark):
    rows = [("g1", "e"), ("g1", "e"), ("g2", "e"), ("g2", "p"), ("g3", "e"), ("g3", "e"), ("g3", "e"), ("g3", "p")]
    df = spark.createDataFrame(rows, "g string, label string")
    got = {r["g"]: round(r["entropy"], 6) for r in label_stats.label_entropy(df, ["g"]).collect()}
    assert got == {"g1": 0.0, "g2": 1.0, "g3": 0.811278}


def test_gains_are_bounded_and_two_valued_attributes_tie(spark):
    gains = label_stats.split_gains(_records(spark, ODD_ROWS)).collect()
    counts = Counter(label for label, _ in ODD_ROWS)
    h = _entropy(counts)
    assert all(-1e-12 <= r["gain"] <= h + 1e-12 for r in gains)
    rows = [("e", ["a"]), ("p", ["b"]), ("e", ["a"]), ("e", ["b"])]
    two = label_stats.split_gains(_records(spark, rows)).collect()
    assert round(two[0]["gain"], 12) == round(two[1]["gain"], 12)


def test_rules_cover_each_training_row_once(spark, tiny_tables):
    train = specimens.specimen_rows(spark, tiny_tables, ("train",))
    nodes = specimens.fit_tree(train, 4).node_table().drop("tree_id")
    rules = specimens.rules_from_nodes(nodes).collect()
    rows = [list(r["attributes"]) for r in train.collect()]

    def holds(rule, attrs):
        if rule == "true":
            return True
        for part in rule.split(" AND "):
            lhs, op, rhs = part.split(" ", 2)
            value = attrs[int(lhs[1:])]
            if (op == "=") != (value == rhs):
                return False
        return True

    for attrs in rows:
        assert sum(holds(r["rule"], attrs) for r in rules) == 1


def test_feature_importance_matches_the_node_table(spark, tiny_tables):
    train = specimens.specimen_rows(spark, tiny_tables, ("train",))
    model = specimens.fit_forest(train, n_trees=3, m=6, seed=9)
    got = {r["attr"]: (r["n_splits"], r["weighted_gain"], r["importance"])
           for r in specimens.importance_from_nodes(model.node_table(gain_places=12)).collect()}
    expect, total = {}, 0.0
    for n in model.nodes.collect():
        if n["attr"] is not None:
            k, wg = expect.get(n["attr"], (0, 0.0))
            expect[n["attr"]] = (k + 1, wg + n["n"] * round(n["gain"], 12))
            total += n["n"] * round(n["gain"], 12)
    assert set(got) == set(expect)
    for attr, (k, wg) in expect.items():
        assert got[attr][0] == k
        assert abs(got[attr][1] - wg) < 1e-6 and abs(got[attr][2] - wg / total) < 1e-9
    assert abs(sum(v[2] for v in got.values()) - 1.0) < 1e-9


def test_classifier_from_text_counts_valid_lines_in_any_order(spark, scratch):
    # Made-up lines: the odour code decides the label; some lines repeat, some are invalid.
    def line(label, odor, habitat="d"):
        codes = [c[0] for c in specimens.ATTRIBUTE_CODES]
        codes[specimens.ODOR], codes[specimens.HABITAT] = odor, habitat
        return ",".join([label, *codes])

    train = [line("e", "a"), line("e", "l"), line("p", "f"), line("p", "c"), line("p", "c")] * 6 + ["e,x", "", line("q", "a")]
    test = [line("e", "a", "g"), line("p", "f", "g"), line("e", "f", "g"), line("p", "c", "zz"), "p"]
    results = []
    for i, order in enumerate((train, train[::-1])):
        for name, lines, files in (("train", order, i + 1), ("test", test, 1)):
            spark.createDataFrame([(x,) for x in lines], "value string").repartition(files).write.text(f"{scratch}/{i}/{name}")
        results.append(specimens.classifier_from_text(spark, f"{scratch}/{i}/train", f"{scratch}/{i}/test", n_trees=5).first())
    assert results[0] == results[1]
    assert (results[0]["n_train"], results[0]["n_test"], results[0]["tree_correct"]) == (30, 3, 2)
    assert results[0]["tree_accuracy"] == pytest.approx(2 / 3)


def test_repeated_specimens_are_found_without_holding_their_arrays(spark, scratch, capsys):
    odd = [["a"] * 22, ["a"] * 21 + [None], ["ab", ""] + ["a"] * 20, ["", "ab"] + ["a"] * 20, ["é", "\U0001d4b3", "\n"] + ["?"] * 19]
    rows = [(i, "train", "e", attributes) for i, attributes in enumerate(odd)]
    schema = "specimen_id long, split string, label string, attributes array<string>"
    spark.createDataFrame(rows + rows, schema).write.parquet(f"{scratch}/specimen.parquet")
    found = specimens.specimen_rows(spark, str(scratch))
    assert sorted(map(tuple, found.collect())) == rows
    found.explain()
    keys = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate(keys=" in line]
    assert keys and all("letters#" in line and "attributes#" not in line.split("functions=")[0] for line in keys)


def test_lines_are_checked_with_one_pattern(spark, capsys):
    fields = [codes[-1] for codes in specimens.ATTRIBUTE_CODES]
    # Lines made up for the test, most of them deliberately wrong.
    lines = {",".join(["e", *fields]): None, ",".join(["x", *fields]): "bad_label", ",".join(["p", *fields, "d"]): "wrong_attribute_count"}
    lines |= {",".join(["p", value, *fields[1:]]): "unknown_code" for value in ("", "?", "S", "ss", "é", "\n")}
    lines |= {",".join(["p", *fields[:10], "?", *fields[11:]]): None}
    parsed = specimens.parse_labeled_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert {r["line"]: r["reason"] for r in parsed.collect()} == lines
    parsed.explain()
    assert "lambda" not in capsys.readouterr().out
