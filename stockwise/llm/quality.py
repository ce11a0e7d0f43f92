"""Quality rules: document statistics judged by gradient-boosted trees.

Spark ML fits the trees.  They are flattened into numpy node arrays, which score
a whole batch at once, and their leaves are bounded so that more symbols or more
repetition can never make a document look better.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import bounded_sample, corpus_table
from stockwise.session import new_output_path, write_parquet

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("n_words", "chars_per_word", "symbols_per_word", "dup_lines_per_word", "repeat_share", "distinct_share")
# Features of which more can only make a document look worse.
WORSE_WITH_MORE = ("symbols_per_word", "dup_lines_per_word", "repeat_share")


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS, and the number of distinct words."""
    words = (text or "").encode().split()
    n = len(words)
    if not n:
        return 0, 0, sum(map((text or "").count, SYMBOLS)), 0, 0, 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    repeated = np.zeros(n, bool)
    if n > 3:
        ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, place, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = count[place] > 1
        for k in range(3):
            repeated[k:n - 2 + k] |= again
    return (n, len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int(repeated.sum()), len(number))


def _features(stats: np.ndarray) -> np.ndarray:
    """The columns named in FEATURES, from rows of text_statistics."""
    words = np.maximum(stats[:, 0], 1)
    return np.column_stack([stats[:, 0], *(stats[:, i] / words for i in range(1, 6))]).astype(float)


class Trees(NamedTuple):
    """Nodes of all trees in one set of arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int


def flatten_trees(descriptions: list[str], weights: list[float], rising: set[int]) -> Trees:
    """Node arrays of fitted trees, from Spark's text description of each.

    Along every split on a feature of ``rising``, leaves on the upper side are kept at or above
    those on the lower side, so the sum never falls as that feature grows.
    """
    nodes: list[list[float]] = []

    def add(lines: Iterator[str]) -> int:
        line, at = next(lines), len(nodes)
        if line.startswith("Predict"):
            nodes.append([0, 0.0, at, at, float(line.split(":")[1])])
            return at
        condition = line[line.index("(") + 1:-1].split()
        nodes.append([int(condition[1]), float(condition[3]), 0, 0, 0.0])
        nodes[at][2] = add(lines)
        next(lines)
        nodes[at][3] = add(lines)
        return at

    def leaves(at: int) -> list[float]:
        _, _, left, right, value = nodes[at]
        return [value] if left == at else leaves(left) + leaves(right)

    def bound(at: int, low: float, high: float) -> int:
        feature, _, left, right, value = nodes[at]
        if left == at:
            nodes[at][4] = min(max(value, low), high)
            return 0
        middle = min(max((np.mean(leaves(left)) + np.mean(leaves(right))) / 2, low), high)
        ordered = feature in rising
        return 1 + max(bound(left, low, middle if ordered else high), bound(right, middle if ordered else low, high))

    roots, depth = [], 0
    for text, weight in zip(descriptions, weights, strict=True):
        lines = (line.strip() for line in text.splitlines() if line.strip().startswith(("If", "Else", "Predict")))
        roots.append(add(lines))
        depth = max(depth, bound(roots[-1], -np.inf, np.inf))
        for node in nodes[roots[-1]:]:
            node[4] *= weight
    columns = np.array(nodes, float).reshape(-1, 5).T
    return Trees(columns[0].astype(int), columns[1], columns[2].astype(int), columns[3].astype(int), columns[4],
                 np.array(roots, int), depth)


def poor_probability(trees: Trees, features: np.ndarray) -> np.ndarray:
    """Probability that each row is a poor document; 0 without trees."""
    if not len(trees.roots):
        return np.zeros(len(features))
    node = np.tile(trees.roots, (len(features), 1))
    rows = np.arange(len(features))[:, None]
    for _ in range(trees.depth):
        node = np.where(features[rows, trees.feature[node]] <= trees.threshold[node], trees.left[node], trees.right[node])
    return 1 / (1 + np.exp(-2 * trees.value[node].sum(axis=1)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 15) -> Trees:
    """Trees that tell poor documents (quality 0) from good ones, by their statistics.

    Fitted on a sample of about ``max_rows`` labelled documents.  Without labels of both kinds
    there are no trees, and no document is judged poor.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = np.array([text_statistics(text) for text in batch["text"]]).reshape(-1, 6)
            yield pd.DataFrame({"values": list(_features(stats)), "label": 1.0 - batch["quality"]})

    chosen = bounded_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id", max_rows)
    # The sample is bounded, so the documents need not move.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
            .mapInPandas(measure, "values array<double>, label double"))
    rows = write_parquet(rows, new_output_path(docs.sparkSession, "quality-sample"))
    if rows.select("label").distinct().count() < 2:
        return flatten_trees([], [], set())
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=7).fit(
        rows.coalesce(2).select(array_to_vector("values").alias("features"), "label"))
    return flatten_trees([t.toDebugString for t in model.trees], list(model.treeWeights),
                         {FEATURES.index(f) for f in WORSE_WITH_MORE})


def judge_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Per row of ``docs``: doc_id, its counts, base_failed, kept and poor (the trees' probability).

    A document fails the base rules with fewer than 50 words, or with over half of its words in
    repeated three-word windows; the trees judge the others.  A null text has no words.  Repeated
    rows each get their result; other columns are ignored.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = np.array([text_statistics(text) for text in batch["text"]]).reshape(-1, 6)
            result = pd.DataFrame(stats[:, :5], columns=list(COUNTS))
            result.insert(0, "doc_id", batch["doc_id"].array)
            failed = (stats[:, 0] < 50) | (100 * stats[:, 4] > 50 * stats[:, 0])
            poor = poor_probability(trees, _features(stats))
            yield result.assign(base_failed=failed, kept=~failed & (poor < 0.5), poor=poor)

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text").mapInPandas(
        judge, f"doc_id long, {counts}, base_failed boolean, kept boolean, poor double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with trees fitted on the labelled ones."""
    docs = corpus_table(spark, data_dir)
    return judge_quality(docs, fit_quality(docs, corpus_table(spark, data_dir, "labels")))
