"""A quality classifier made of few, readable rules on text statistics.

Small trees fitted to labelled documents propose rules: every path from a root
to a node is a conjunction of thresholds on statistics. A logistic regression
with a lasso penalty gives most rules no weight. The rest compile into one
Spark column expression, so scoring runs inside the query plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.llm.wordcodes import WordBatch, mix, word_batches
from boletim.session import cut_lineage

MAX_LABELLED = 50_000

# Shares rather than sizes: a long text is not worse for being long.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "bang": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@\\^_`{}~[]",
    "line": b"\n",
    "wide": bytes(range(128, 256)),
}
STATISTICS = (
    "word_bytes", *(f"{name}_share" for name in _CLASSES), "repeat_share", "distinct_triple_share",
)


def _distinct(rows: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Distinct codes of each row."""
    tagged = np.sort(mix(codes) & np.uint64((1 << 40) - 1) | rows.astype(np.uint64) << np.uint64(40))
    first = np.ones(len(tagged), bool)
    first[1:] = tagged[1:] != tagged[:-1]
    return np.bincount((tagged[first] >> np.uint64(40)).astype(np.int64), minlength=n)


def statistics(batch: WordBatch) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of the batch; zeros without words."""
    n, words, offsets = batch.rows, np.diff(batch.bounds), batch.offsets
    size, some = np.maximum(np.diff(offsets), 1), np.maximum(words, 1)
    rows = np.repeat(np.arange(n), words)
    columns = [np.bincount(rows, batch.ends - batch.starts, n) / some]
    for letters in _CLASSES.values():
        member = np.zeros(256, np.int32)
        member[list(letters)] = 1
        sums = np.zeros(len(batch.data) + 1, np.int32)
        np.cumsum(member[batch.data], out=sums[1:])
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    codes = batch.codes
    same = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    columns.append(np.bincount(rows[1:][same], minlength=n) / some)
    inside = rows[2:] == rows[:-2]
    triples = (codes[2:] + mix(codes[1:-1] + mix(codes[:-2])))[inside]
    columns.append(_distinct(rows[2:][inside], triples, n) / np.maximum(words - 2, 1))
    return np.column_stack(columns).astype(float)


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns of ``STATISTICS`` for the whole text,
    which replace columns of the same names. A null text counts as empty."""
    kept = documents.drop(*STATISTICS)
    at = kept.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(STATISTICS)))]
            for words in word_batches(batch.column(at)):
                found.append(statistics(words))
            table = np.concatenate(found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(table[:, i]) for i in range(len(STATISTICS)))], [*batch.schema.names, *STATISTICS]
            )

    schema = T.StructType([*kept.schema, *(T.StructField(name, T.DoubleType()) for name in STATISTICS)])
    return kept.mapInArrow(add, schema)


Condition = tuple[int, str, float]  # statistic, "<=" or ">", threshold


@dataclass(frozen=True)
class RuleModel:
    """score = logistic(intercept + the weights of the rules that hold)"""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self) -> Column:
        terms = [F.when(rule_column(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
        total = sum(terms, F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def rule_column(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, [F.col(STATISTICS[i]) <= t if op == "<=" else F.col(STATISTICS[i]) > t for i, op, t in rule])


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Paths from the root to every other node of the trees in a model's
    ``toDebugString``; tighter thresholds absorb wider ones."""
    rules, path = set(), []
    for line in description.splitlines():
        if "Tree " in line:
            path = []
        if not (found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line)):
            continue
        path = [(depth, c) for depth, c in path if depth < len(found[1])]
        path.append((len(found[1]), (int(found[2]), found[3], float(found[4]))))
        tightest: dict[tuple[int, str], float] = {}
        for _, (i, op, t) in path:
            tightest[i, op] = (min if op == "<=" else max)(t, tightest.get((i, op), t))
        rules.add(tuple(sorted((i, op, t) for (i, op), t in tightest.items())))
    return rules


def fit_rules(labelled: DataFrame, label: str, max_labelled: int = MAX_LABELLED, seed: int = 7) -> RuleModel:
    """A model of ``label`` (0 or 1) from rows with the columns of ``STATISTICS``.

    Beyond ``max_labelled`` rows a seeded sample of about that size is used.
    Rows without a label are left out. Without rows of both labels the model
    has no rules and gives the smoothed share of label 1.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("_label"), *STATISTICS)
    n = labelled.count()
    sample = labelled.sample(max_labelled / n, seed) if n > max_labelled else labelled
    sample = cut_lineage(sample.coalesce(8))
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(float(np.log((good + 1) / (n - good + 1))))
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_all", numTrees=20, maxDepth=4, subsamplingRate=0.7, seed=seed)
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="_all").transform(sample)
    rules = sorted(tree_rules(forest.fit(vectors).toDebugString))
    if not rules:
        return RuleModel(float(np.log(good / (n - good))))
    held = sample.select("_label", F.array(*[rule_column(r).cast("double") for r in rules]).alias("_held"))
    lasso = LogisticRegression(labelCol="_label", featuresCol="_rules", elasticNetParam=1.0, regParam=0.002, maxIter=60)
    fitted = lasso.fit(held.select("_label", array_to_vector("_held").alias("_rules")))
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))
