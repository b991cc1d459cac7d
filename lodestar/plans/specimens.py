"""Classifier jobs over the ``specimen`` table.

A specimen has a label (``e`` or ``p``) and 22 one-letter categorical
attributes. Training rows are ``split = 'train'`` with a label and exactly 22
attributes, one row per ``specimen_id`` (repeats are copies); test rows are
the same with ``split = 'test'``. Values compare exactly as stored.

Constants ending in ``_SQL`` state results in plain SQL over a view named
``specimen``; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators import evaluation, forest, label_stats
from lodestar.operators.sampling import SORTED_ROWS, bootstrap_sample, feature_subspace
from lodestar.operators.tree_model import TreeModel, with_predictions
from lodestar.operators.trees import grow
from lodestar.tables import read_table

N_ATTRIBUTES = 22
ODOR, HABITAT = 4, 21

# The one-letter codes each attribute may take, in attribute order (cap-shape,
# cap-surface, cap-color, bruises, odor, gill-attachment, gill-spacing,
# gill-size, gill-color, stalk-shape, stalk-root, stalk-surface-above-ring,
# stalk-surface-below-ring, stalk-color-above-ring, stalk-color-below-ring,
# veil-type, veil-color, ring-number, ring-type, spore-print-color,
# population, habitat). '?' marks a missing stalk-root.
ATTRIBUTE_CODES = [
    "bcfksx", "fgsy", "bcegnpruwy", "ft", "acflmnpsy", "af", "cw", "bn",
    "beghknopruwy", "et", "?bcer", "fksy", "fksy", "bcegnopwy", "bcegnopwy", "p",
    "nowy", "not", "eflnp", "bhknoruwy", "acnsvy", "dglmpuw",
]
LABELS = ["e", "p"]
DEFAULT_SEED = 42
DEFAULT_TREES = 20
DEFAULT_M = 10

# The training rows in SQL, shared by the SQL versions below.
_TRAIN_SQL = """
train AS (SELECT DISTINCT ON (specimen_id) specimen_id, label, attributes FROM specimen
          WHERE split = 'train' AND label IS NOT NULL AND len(attributes) = 22)"""


def specimen_rows(spark: SparkSession, tables: str, splits=("train",)) -> DataFrame:
    """Usable rows of the given splits: labelled, 22 attributes, one per id.

    Rows sharing a ``specimen_id`` are copies, so whole-row ``distinct``
    removes the repeats; it plans as a hash aggregate that combines copies
    before the shuffle (deduplicating on the id alone would sort every row).
    Attributes of one letter each are compared as one short text: an array of
    them takes five times the memory, which large tables would spill.
    """
    specimen = read_table(spark, tables, "specimen")
    usable = specimen.filter(F.col("split").isin(list(splits)) & F.col("label").isNotNull()
                             & (F.size("attributes") == N_ATTRIBUTES))
    text = F.array_join("attributes", "")
    # As many letters as attributes, none of them empty or NULL: one letter each.
    lettered = F.coalesce((F.length(text) == N_ATTRIBUTES) & ~F.array_contains("attributes", ""), F.lit(False))
    slim = usable.select("specimen_id", "split", "label", F.when(lettered, text).alias("letters"),
                         F.when(~lettered, F.col("attributes")).alias("others"))
    return slim.distinct().select("specimen_id", "split", "label",
                                  F.coalesce("others", F.split("letters", "")).alias("attributes"))


def _train(spark, tables):
    return specimen_rows(spark, tables, ("train",))


def _test(spark, tables):
    return specimen_rows(spark, tables, ("test",))


# --------------------------------------------------------------------------- text ingestion


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """Label-first comma-delimited lines with their fields and a rejection reason.

    Each line is stripped of surrounding white space and split on commas; the
    first field is the label and the rest are the attributes. A line is valid
    when the label is known, there are 22 attributes, and each is one of its
    attribute's codes (case-sensitive).
    """
    from lodestar.sources.labeled import split_labeled
    parsed = split_labeled(lines)
    # One pattern for all attributes is faster than asking them one by one.
    known = F.array_join("attributes", ",").rlike("^" + ",".join(f"[{codes}]" for codes in ATTRIBUTE_CODES) + r"\z")
    reason = (F.when(~F.col("label").isin(LABELS), F.lit("bad_label"))
              .when(F.size("attributes") != N_ATTRIBUTES, F.lit("wrong_attribute_count"))
              .when(~known, F.lit("unknown_code")))
    return parsed.withColumn("reason", reason)


def ingest_specimen_text(spark: SparkSession, folders: dict[str, str], table: str,
                         quarantine: str) -> DataFrame:
    """Read label-first text folders (one per split), validate, quarantine bad
    lines and write the valid rows as a table; returns the table."""
    from lodestar.sources.delimited import read_lines
    from lodestar.session import fresh_path
    frames = [read_lines(spark, path).select(F.lit(split).alias("split"), "line")
              for split, path in folders.items()]
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    parsed = parse_labeled_lines(lines)
    staged = fresh_path(spark, "staging", "specimen_lines")
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    (parsed.filter(F.col("reason").isNotNull()).select("split", "line", "reason")
     .write.mode("overwrite").parquet(quarantine))
    (parsed.filter(F.col("reason").isNull()).select("split", "label", "attributes")
     .write.mode("overwrite").parquet(table))
    return spark.read.parquet(table)


# --------------------------------------------------------------------------- label statistics


def specimen_class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count and share of each label within the training and the test rows."""
    rows = specimen_rows(spark, tables, ("train", "test"))
    return label_stats.class_distribution(rows, ["split"]).select("split", "label", "n", "share")


SPECIMEN_CLASS_DISTRIBUTION_SQL = """
WITH rows AS (SELECT DISTINCT ON (specimen_id) specimen_id, split, label FROM specimen
              WHERE split IN ('train', 'test') AND label IS NOT NULL AND len(attributes) = 22)
SELECT split, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM rows GROUP BY split, label
"""


def specimen_label_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Label entropy in bits within each habitat (attribute 21) of the training rows."""
    rows = _train(spark, tables).withColumn("habitat", F.col("attributes")[HABITAT])
    return label_stats.label_entropy(rows, ["habitat"])


SPECIMEN_LABEL_ENTROPY_SQL = f"""
WITH {_TRAIN_SQL},
c AS (SELECT attributes[22] AS habitat, label, count(*)::DOUBLE AS c FROM train GROUP BY ALL)
SELECT habitat, CAST(sum(c) AS BIGINT) AS n,
       -sum((c / tot) * log2(c / tot)) + 0.0 AS entropy
FROM (SELECT *, sum(c) OVER (PARTITION BY habitat) AS tot FROM c) GROUP BY habitat
"""


def specimen_majority_label(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent training label per odor value (attribute 4)."""
    rows = _train(spark, tables).withColumn("odor", F.col("attributes")[ODOR])
    return label_stats.majority_label(rows, ["odor"])


SPECIMEN_MAJORITY_LABEL_SQL = f"""
WITH {_TRAIN_SQL},
c AS (SELECT attributes[5] AS odor, label, count(*) AS c FROM train GROUP BY ALL)
SELECT odor, sum(c)::BIGINT AS n, first(label ORDER BY c DESC, label) AS label, max(c) AS n_label
FROM c GROUP BY odor
"""


def specimen_attribute_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values of each attribute in the training rows, with row counts."""
    return label_stats.attribute_domains(_train(spark, tables)).select(
        F.col("attr").cast("int").alias("attr"), "val", "n")


SPECIMEN_ATTRIBUTE_DOMAINS_SQL = f"""
WITH {_TRAIN_SQL}
SELECT i::INT AS attr, attributes[i + 1] AS val, count(*) AS n
FROM train, range(22) r(i) GROUP BY ALL
"""


def specimen_group_purity(spark: SparkSession, tables: str) -> DataFrame:
    """Per habitat: size, single label, identical attribute arrays."""
    rows = _train(spark, tables).withColumn("habitat", F.col("attributes")[HABITAT])
    return label_stats.group_purity(rows, ["habitat"])


SPECIMEN_GROUP_PURITY_SQL = f"""
WITH {_TRAIN_SQL}
SELECT attributes[22] AS habitat, count(*) AS n,
       count(DISTINCT label) = 1 AS single_label,
       count(DISTINCT attributes) = 1 AS same_attributes
FROM train GROUP BY 1
"""


def specimen_label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute vectors seen with both labels in the training rows."""
    rows = _train(spark, tables)
    out = rows.groupBy("attributes").agg(
        F.count_if(F.col("label") == "e").alias("n_e"),
        F.count_if(F.col("label") == "p").alias("n_p"),
        (F.min("label") != F.max("label")).alias("_mixed"))
    return out.filter("_mixed").select(F.array_join("attributes", ",").alias("attributes_text"),
                                       "n_e", "n_p")


SPECIMEN_LABEL_CONFLICTS_SQL = f"""
WITH {_TRAIN_SQL}
SELECT array_to_string(attributes, ',') AS attributes_text,
       count(*) FILTER (WHERE label = 'e') AS n_e, count(*) FILTER (WHERE label = 'p') AS n_p
FROM train GROUP BY attributes HAVING count(DISTINCT label) >= 2
"""


# --------------------------------------------------------------------------- the root split search


def specimen_split_gains(spark: SparkSession, tables: str) -> DataFrame:
    """Information gain of every ``attribute == value`` test at the root."""
    gains = label_stats.split_gains(_train(spark, tables))
    return gains.select("attr", "val", F.round("gain", 6).alias("gain"))


_GAINS_SQL = f"""
WITH {_TRAIN_SQL},
ex AS (SELECT label, i AS attr, attributes[i + 1] AS val FROM train, range(22) r(i)),
tot AS (SELECT count(*)::DOUBLE AS n FROM train),
lab AS (SELECT label, count(*)::DOUBLE AS t FROM train GROUP BY label),
hall AS (SELECT -sum((t / n) * log2(t / n)) AS h, sum(t * log2(t)) AS ft FROM lab, tot),
c AS (SELECT attr, val, ex.label, count(*)::DOUBLE AS c FROM ex GROUP BY ALL),
per AS (
  SELECT attr, val, sum(c) AS nl,
         sum(c * log2(c)) AS fc,
         sum(t * log2(t) - CASE WHEN t > c THEN (t - c) * log2(t - c) ELSE 0 END) AS fr_fix
  FROM c JOIN lab USING (label) GROUP BY attr, val)
SELECT attr::INT AS attr, val,
       greatest(h - ((CASE WHEN nl > 0 THEN nl * log2(nl) ELSE 0 END) - fc
                + (CASE WHEN n - nl > 0 THEN (n - nl) * log2(n - nl) ELSE 0 END) - (ft - fr_fix)) / n,
                0.0) AS gain
FROM per, tot, hall
"""

SPECIMEN_SPLIT_GAINS_SQL = f"SELECT attr, val, round(gain, 6) AS gain FROM ({_GAINS_SQL})"

SPECIMEN_BEST_SPLIT_SQL = f"""
SELECT attr, val, round(gain, 6) AS gain FROM ({_GAINS_SQL})
WHERE round(gain, 12) > 0 ORDER BY round(gain, 12) DESC, attr, val LIMIT 1
"""


def specimen_best_split(spark: SparkSession, tables: str) -> DataFrame:
    """The best root test (greatest positive gain; ties to lowest attr, then val)."""
    best = label_stats.best_split(_train(spark, tables))
    return best.select("attr", "val", F.round("gain", 6).alias("gain"))


def specimen_split_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each training row's side under the best root test.

    The test is one row, read on the driver, then applied as a column
    expression. Without a positive test no row matches, so all go right.
    """
    train = _train(spark, tables)
    best = label_stats.best_split(train).first()
    if best is None:
        return train.select("specimen_id", F.lit("R").alias("side"))
    return train.select("specimen_id", label_stats.split_side(best["attr"], best["val"]).alias("side"))


SPECIMEN_SPLIT_ROWS_SQL = f"""
WITH {_TRAIN_SQL}, best AS ({SPECIMEN_BEST_SPLIT_SQL})
SELECT specimen_id, CASE WHEN train.attributes[best.attr + 1] = best.val THEN 'L' ELSE 'R' END AS side
FROM train, best
"""


# --------------------------------------------------------------------------- forests: draws


def specimen_bootstrap_sample(spark: SparkSession, tables: str, n_trees: int = DEFAULT_TREES,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Bootstrap weights of the training rows for each tree."""
    return bootstrap_sample(_train(spark, tables), "specimen_id", n_trees, seed)


SPECIMEN_BOOTSTRAP_SAMPLE_SQL = f"""
WITH {_TRAIN_SQL},
pos AS (SELECT specimen_id, row_number() OVER (ORDER BY specimen_id) - 1 AS p FROM train),
nn AS (SELECT count(*) AS n FROM train),
draws AS (SELECT (id // n)::INT AS tree_id, id % n AS i, n
          FROM nn, (SELECT unnest(range(20 * (SELECT n FROM nn))) AS id)),
picked AS (SELECT tree_id,
                  ('0x' || substr(md5('42:b:' || tree_id || ':' || i), 1, 15))::BIGINT % n AS p
           FROM draws)
SELECT tree_id, specimen_id, count(*) AS weight FROM picked JOIN pos USING (p)
GROUP BY tree_id, specimen_id
"""


def _attribute_indices(train: DataFrame) -> DataFrame:
    return train.select(F.posexplode("attributes")).select(F.col("pos").alias("attr")).distinct()


def specimen_feature_subspace(spark: SparkSession, tables: str, n_trees: int = DEFAULT_TREES,
                              m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``m`` attributes each tree may test, drawn once per tree."""
    return feature_subspace(_attribute_indices(_train(spark, tables)), n_trees, m, seed)


SPECIMEN_FEATURE_SUBSPACE_SQL = """
WITH h AS (SELECT (id // 22)::INT AS tree_id, (id % 22)::INT AS attr,
                  ('0x' || substr(md5('42:f:' || (id // 22) || ':' || (id % 22)), 1, 15))::BIGINT AS h
           FROM range(20 * 22) r(id))
SELECT tree_id, attr FROM (
  SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY h, attr) AS r FROM h) WHERE r <= 10
"""


# --------------------------------------------------------------------------- models


def fit_tree(train: DataFrame, max_depth: int | None = None) -> TreeModel:
    """The entropy tree over training rows (all attributes allowed)."""
    return forest.tree_fit(train, max_depth)


def fit_forest(train: DataFrame, n_trees: int = DEFAULT_TREES, m: int = DEFAULT_M,
               seed: int = DEFAULT_SEED, max_depth: int | None = None) -> TreeModel:
    """A random forest: one tree per bootstrap sample and attribute subspace."""
    return forest.forest_fit(train, "specimen_id", n_trees, m, seed, max_depth)


def _scored(model: TreeModel, test: DataFrame) -> DataFrame:
    return forest.tree_predict(model, test.select("specimen_id", "label", "attributes"))


def specimen_tree_fit(spark: SparkSession, tables: str, max_depth: int | None = None) -> DataFrame:
    """The decision tree grown on the training rows, as a node table."""
    model = fit_tree(_train(spark, tables), max_depth)
    return model.node_table().drop("tree_id")


def specimen_tree_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Every test row scored by the decision tree."""
    model = fit_tree(_train(spark, tables))
    return _scored(model, _test(spark, tables)).select("specimen_id", "label", "prediction")


def specimen_forest_fit(spark: SparkSession, tables: str, n_trees: int = DEFAULT_TREES,
                        m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """All trees of the random forest as one node table."""
    return fit_forest(_train(spark, tables), n_trees, m, seed).node_table()


def specimen_forest_predict(spark: SparkSession, tables: str, n_trees: int = DEFAULT_TREES,
                            m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every test row with the forest's votes and majority prediction."""
    model = fit_forest(_train(spark, tables), n_trees, m, seed)
    scored = forest.forest_predict(model, _test(spark, tables).select("specimen_id", "label", "attributes"))
    votes = [F.col(f"votes_{lab}") if f"votes_{lab}" in scored.columns else F.lit(0).cast("int")
             for lab in LABELS]
    return scored.select("specimen_id", "label", votes[0].alias("votes_e"), votes[1].alias("votes_p"),
                         "prediction")


def specimen_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows per (true label, tree prediction)."""
    model = fit_tree(_train(spark, tables))
    return evaluation.confusion_matrix(_scored(model, _test(spark, tables)))


def accuracy_by_habitat(spark: SparkSession, tables: str) -> DataFrame:
    """Tree accuracy on the test rows per habitat, plus an ``'ALL'`` row."""
    model = fit_tree(_train(spark, tables))
    scored = _scored(model, _test(spark, tables)).withColumn("habitat", F.col("attributes")[HABITAT])
    per = scored.groupBy("habitat").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"))
    total = per.agg(F.lit("ALL").alias("habitat"), F.sum("n").alias("n"),
                    F.sum("n_correct").alias("n_correct"))
    out = per.unionByName(total)
    return out.withColumn("accuracy", (F.col("n_correct") / F.col("n")).cast("double"))


def train_and_evaluate(spark: SparkSession, tables: str, model: str = "tree",
                       n_trees: int = DEFAULT_TREES, m: int = DEFAULT_M,
                       seed: int = DEFAULT_SEED, max_depth: int | None = None) -> DataFrame:
    """The classifier job: fit a ``'tree'`` or a ``'forest'``, score the test rows."""
    train, test = _train(spark, tables), _test(spark, tables)
    if model == "tree":
        fitted = fit_tree(train, max_depth)
    elif model == "forest":
        fitted = fit_forest(train, n_trees, m, seed, max_depth)
    else:
        raise ValueError(f"unknown model {model!r}; use 'tree' or 'forest'")
    n_train = fitted.nodes.filter("node = ''").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    scored = _scored(fitted, test)
    acc = evaluation.accuracy(scored)
    return acc.select(F.lit(model).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"),
                      F.col("n").alias("n_test"), "n_correct", "accuracy")


def tree_train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """The classifier job with a decision tree."""
    return train_and_evaluate(spark, tables, "tree")


def forest_train_and_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """The classifier job with a 20-tree forest on 10 attributes per tree."""
    return train_and_evaluate(spark, tables, "forest")


def tree_depth_sweep(spark: SparkSession, tables: str, depths=range(0, 9)) -> DataFrame:
    """Test accuracy of trees limited to each depth.

    Growth is level by level, so the tree limited to depth ``k`` is the
    deepest one cut at ``k``: one fit serves every depth, and one pass over
    the test rows scores all of them.
    """
    depths = list(depths)
    full = fit_tree(_train(spark, tables), max(depths))
    label = full.predictions_by_depth(depths)
    right = F.transform("predicted", lambda p: F.coalesce(p == F.col("label"), F.lit(False)))
    found = (_test(spark, tables).select("label", label.alias("predicted")).select(right.alias("right"))
             .agg(F.count("*").alias("n"), *[F.count_if(F.col("right")[i]) for i in range(len(depths))]).first())
    sizes = full.nodes.agg(*[F.count_if(F.length("node") <= k) for k in depths]).first()
    rows = [(k, size, found["n"], correct, correct / found["n"] if found["n"] else None)
            for k, size, correct in zip(depths, sizes, found[1:])]
    return spark.createDataFrame(
        rows, "max_depth int, n_nodes long, n_test long, n_correct long, accuracy double")


def select_depth(train: DataFrame, test: DataFrame, depths=range(0, 11), row_id: str = "specimen_id",
                 folds: int = 5) -> DataFrame:
    """Choose a tree's depth limit by cross-validation on ``train`` alone.

    A row's fold is the remainder of its id. One growth serves everything: tree
    ``k`` grows without fold ``k``, the last tree on all rows, and shallower
    trees are the deepest ones cut. Returns one row per depth; the chosen one
    (most correct rows, then the smallest depth) has the accuracy on ``test``.
    """
    depths = list(depths)
    fold = F.pmod(F.col(row_id), F.lit(folds)).cast("int")
    draws = F.transform(F.filter(F.sequence(F.lit(0), F.lit(folds)), lambda k: k != fold),
                        lambda k: F.struct(k.alias("tree_id"), F.lit(1).cast("long").alias("weight")))
    grown = grow(train.select("label", "attributes", draws.alias("draws")), max_depth=max(depths))

    # Every row walks one tree once: the one grown without its fold.
    held_back = train.select("label", grown.predictions_by_depth(depths, tree=fold).alias("predicted"))
    *counts, n_train = held_back.agg(*[F.count_if(F.col("predicted")[i] == F.col("label")) for i in range(len(depths))],
                                     F.count("*")).first()
    chosen = depths[counts.index(max(counts))]
    final = F.get(grown.predictions_by_depth([chosen], tree=folds), F.lit(0)).alias("predicted")
    accuracy = (test.select("label", final).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
                if n_train else None)
    return train.sparkSession.createDataFrame(
        [(k, n, n / n_train if n_train else None, k == chosen, accuracy if k == chosen else None)
         for k, n in zip(depths, counts)],
        "max_depth int, cv_correct long, cv_accuracy double, chosen boolean, test_accuracy double")


def tree_depth_selection(spark: SparkSession, tables: str) -> DataFrame:
    """The tree's depth limit chosen by cross-validation, and its test accuracy."""
    return select_depth(_train(spark, tables), _test(spark, tables))


def forest_size_sweep(spark: SparkSession, tables: str, sizes=(1, 5, 10, 20),
                      m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test accuracy of the first ``k`` trees of one seeded forest, per ``k``."""
    sizes = list(sizes)
    full = fit_forest(_train(spark, tables), max(sizes), m, seed)
    test = _test(spark, tables)
    trees = F.col("_trees")
    correct = [F.count_if(full.majority(F.slice(trees, 1, k)) == F.col("label")).alias(f"c{k}") for k in sizes]
    row = with_predictions(full, test, "_trees").agg(F.count(F.lit(1)).alias("n"), *correct).first()
    rows = [(k, row["n"], row[f"c{k}"], (row[f"c{k}"] / row["n"]) if row["n"] else None)
            for k in sizes]
    return spark.createDataFrame(rows, "n_trees int, n_test long, n_correct long, accuracy double")


def importance_from_nodes(nodes: DataFrame) -> DataFrame:
    """Per attribute: splits, summed ``n * gain`` over them, and that sum's share.

    A split's weight is the information it removes, ``n * gain`` bits over
    its node's rows; shares sum to 1 over attributes that split anywhere.
    """
    splits = nodes.filter(F.col("attr").isNotNull())
    per_attr = splits.groupBy("attr").agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.sum(F.col("n") * F.col("gain")).alias("weighted_gain"))
    total = F.sum("weighted_gain").over(Window.partitionBy())
    return per_attr.withColumn("importance", F.col("weighted_gain") / total)


def forest_feature_importance(spark: SparkSession, tables: str, n_trees: int = DEFAULT_TREES,
                              m: int = DEFAULT_M, seed: int = DEFAULT_SEED) -> DataFrame:
    """How much each attribute's splits explain across the forest's trees.

    Computed from the node table only (one row per node, the model's size),
    so its one-partition total is over a bounded table.
    """
    nodes = fit_forest(_train(spark, tables), n_trees, m, seed).node_table(gain_places=12)
    return importance_from_nodes(nodes)


def tree_rules_export(spark: SparkSession, tables: str) -> DataFrame:
    """One readable rule per leaf of the fitted tree.

    Built from the node table by joining each leaf's path prefixes to the
    inner nodes they name, then ordering the steps.
    """
    nodes = fit_tree(_train(spark, tables)).node_table().drop("tree_id")
    return rules_from_nodes(nodes)


def rules_from_nodes(nodes: DataFrame) -> DataFrame:
    """``node, rule, prediction, n`` for each leaf of a node table."""
    leaves = nodes.filter(F.col("attr").isNull())
    inner = nodes.filter(F.col("attr").isNotNull()).select(
        F.col("node").alias("prefix"), F.col("attr").alias("a"), F.col("val").alias("v"))
    steps = leaves.select("node", F.posexplode(F.split("node", "")).alias("k", "dir")).filter(
        F.col("dir") != "")
    steps = steps.withColumn("prefix", F.substring("node", 1, F.col("k")))
    # Paths take far more room than their compressed files suggest, so neither side is broadcast.
    parts = steps.join(inner.hint("merge"), "prefix").select(
        "node", "k",
        F.concat(F.lit("a"), F.col("a").cast("string"),
                 F.when(F.col("v").isNull(), F.when(F.col("dir") == "L", " IS NULL").otherwise(" IS NOT NULL"))
                 .otherwise(F.concat(F.when(F.col("dir") == "L", " = ").otherwise(" != "), "v"))).alias("part"))
    rules = parts.groupBy("node").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "part"))),
                                 lambda s: s["part"]), " AND ").alias("rule"))
    out = leaves.join(rules.hint("merge"), "node", "left")
    return out.select("node", F.coalesce("rule", F.lit("true")).alias("rule"), "prediction", "n")


def classifier_from_text(spark: SparkSession, train_text: str, test_text: str, n_trees: int = 20, m: int = 10,
                         seed: int = 42) -> DataFrame:
    """Train the tree and the forest on a text file set and score another.

    Invalid lines are quarantined. Lines carry no id: the forest draws from
    their positions in sorted order, so the order of lines and files changes
    nothing. Returns one row of line counts, correct predictions and accuracy.
    """
    from lodestar.operators.relational import sort_by_key
    from lodestar.session import fresh_path
    base = fresh_path(spark, "outputs", "classifier_from_text")
    lines = ingest_specimen_text(spark, {"train": train_text, "test": test_text}, f"{base}/lines",
                                 f"{base}/quarantine")
    train = lines.filter("split = 'train'").select("label", "attributes")
    n_train = train.count()
    train = sort_by_key(train, ["label", "attributes"], position="line_id", num_partitions=1 + n_train // SORTED_ROWS)
    tree = forest.tree_fit(train)
    trees = forest.forest_fit(train, "line_id", n_trees, m, seed)
    scored = forest.tree_predict(trees, forest.tree_predict(tree, lines.filter("split = 'test'"), "by_tree"), "by_forest")
    scored = scored.select((F.col("by_tree") == F.col("label")).alias("tree"),
                           (F.col("by_forest") == F.col("label")).alias("forest"))
    counts = scored.agg(F.count("*").alias("n_test"), F.count_if("tree").alias("tree_correct"),
                        F.count_if("forest").alias("forest_correct"))
    share = {name: F.when(F.col("n_test") > 0, F.col(f"{name}_correct") / F.col("n_test")).alias(f"{name}_accuracy")
             for name in ("tree", "forest")}
    return counts.select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "tree_correct", share["tree"],
                         "forest_correct", share["forest"])
