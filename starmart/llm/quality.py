"""A quality classifier made of few readable rules.

Small decision trees over text statistics are taken apart into their paths,
each a conjunction of thresholds.  A lasso logistic regression weighs these
rules and drops most of them; what is left is compiled into one Spark
column expression.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import run_hashes, scramble, text_slices, word_spans
from starmart.sources.workspace import materialize

STATISTICS = ("words", "word_length", "distinct_words", "repeated_next", "symbols", "upper", "digits", "breaks")
TREES, DEPTH, LASSO = 12, 3, 0.001
CUTOFF = 0.3


def _byte_class(characters) -> np.ndarray:
    out = np.zeros(256, dtype=np.int64)
    out[list(characters)] = 1
    return out


_CLASSES = {
    "symbols": _byte_class(b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"),
    "upper": _byte_class(range(ord("A"), ord("Z") + 1)),
    "digits": _byte_class(range(ord("0"), ord("9") + 1)),
    "breaks": _byte_class(b"\n"),
}


def _statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """STATISTICS of each text of a slice; shares are 0 where there is nothing to share."""
    starts, ends, texts = word_spans(data, offsets)
    count = np.diff(texts)
    size = np.maximum(np.diff(offsets), 1)
    per_word = np.maximum(count, 1)
    words = run_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(count)), count)
    _, first = np.unique(words ^ scramble(text.astype(np.uint64)), return_index=True)
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))

    def total(values):
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    length = np.concatenate(([0], np.cumsum(ends - starts)))
    return [count, (length[texts[1:]] - length[texts[:-1]]) / per_word,
            np.bincount(text[first], minlength=len(count)) / per_word,
            np.bincount(text[again], minlength=len(count)) / per_word,
            *[total(_CLASSES[c][data]) / size for c in STATISTICS[4:]]]


def with_statistics(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` and one double column for each of STATISTICS, of the whole text; null counts as empty."""
    names = [*rows.columns, *STATISTICS]

    def measured(batches):
        for batch in batches:
            parts = [_statistics(data, offsets) for _, data, offsets in text_slices(batch.column("_text"))]
            columns = [np.concatenate(c).astype(float) for c in zip(*parts)] or [np.zeros(0)] * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, columns)],
                                             names=names)

    schema = rows.schema
    for name in STATISTICS:
        schema = schema.add(name, "double")
    return rows.withColumn("_text", F.expr(text).cast("string")).mapInArrow(measured, schema)


def _paths(tree: str) -> list[tuple[tuple[int, str, float], ...]]:
    """The path to every node of a tree, read from Spark's description of it."""
    out, path = [], []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            out.append(tuple(p[1] for p in path))
    return out


def _holds(rule) -> Column:
    tests = [F.col(STATISTICS[i]) <= t if sign == "<=" else F.col(STATISTICS[i]) > t for i, sign, t in rule]
    return reduce(Column.__and__, tests).cast("double")


def fit_rules(examples: DataFrame, seed: int = 7) -> Column:
    """A column, over STATISTICS, with the chance that a text is good.

    ``examples`` holds STATISTICS and ``label`` (double, 0 or 1).  With one
    kind of label only, the chance is that label; with none it is 0.5.
    """
    kinds = [r[0] for r in examples.select("label").distinct().collect()]
    if len(kinds) < 2:
        return F.lit(kinds[0] if kinds else 0.5)
    rows = examples.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(rows)
    rules = sorted({path for tree in forest.trees for path in _paths(tree.toDebugString)})
    if not rules:
        return examples.agg(F.avg("label")).first()[0] * F.lit(1.0)
    marked = rows.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features"))
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(marked)
    score = F.lit(float(lasso.intercept))
    for weight, rule in zip(lasso.coefficients.toArray().tolist(), rules):
        if weight:
            score = score + _holds(rule) * weight
    return 1 / (1 + F.exp(-score))


def _examples(measured: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """Measured texts with their label; a key labelled more than once counts as good if any label says so."""
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(label).cast("double").alias("label"))
    return materialize(measured.join(known, "key").select(*STATISTICS, "label"), "examples")


def score_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, key: str = "doc_id",
                    text: str = "text", label: str = "quality") -> DataFrame:
    """(key, score, predicted) per row: the chance that ``label`` is 1, and whether it reaches CUTOFF.

    ``learn_from`` is a condition on the column ``key`` that says which
    labelled rows may be learnt from; all by default.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    measured = materialize(with_statistics(rows, "text").drop("text"), "statistics")
    known = measured if learn_from is None else measured.where(learn_from)
    score = fit_rules(_examples(known, labels, key, label))
    return measured.select(F.col("key").alias(key), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              label: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose text reaches CUTOFF."""
    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    score = fit_rules(_examples(with_statistics(narrow, "text").drop("text"), labels, key, label))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return with_statistics(rows, f"row.`{text}`").where(score >= CUTOFF).select("row.*")
