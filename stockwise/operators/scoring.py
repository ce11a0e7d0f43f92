"""Scores of many stored models at once, linear ones and tree ensembles alike.

A model travels as one row: where its features lie among all feature values,
its coefficients, and the nodes of its trees laid end to end.  A task scores
every model of an Arrow batch together, in array operations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.features import VECTOR_NAMES, feature_positions

NODE_COLUMNS = ("tree_sizes", "node_feature", "node_left", "node_right", "node_value")
MODEL_COLUMNS = ("model_id", "positions", "intercept", "coef", "use_log1p", *NODE_COLUMNS)


def padded(lists: Sequence[np.ndarray | None], width: int | None = None, dtype: type = float) -> np.ndarray:
    """Lists as the rows of a matrix, filled up with zeros on the right; a null is an empty list."""
    lengths = np.array([0 if v is None else len(v) for v in lists], int)
    out = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)), dtype)
    if lengths.any():
        out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([v for v in lists if v is not None])
    return out


def linear_rows(models: DataFrame) -> DataFrame:
    """Stored linear models (product, mode, model_id, feature_cols, intercept, coef, use_log1p) ready for scoring."""
    nodes = {name: F.lit(None).cast("array<double>" if name == "node_value" else "array<int>") for name in NODE_COLUMNS}
    return models.withColumns({
        **nodes, "positions": feature_positions(F.col("feature_cols"), VECTOR_NAMES), "use_log1p": F.coalesce("use_log1p", F.lit(False)),
    }).select("product", "mode", *MODEL_COLUMNS)


def ensemble_rows(ensembles: DataFrame, trees: DataFrame) -> DataFrame:
    """Stored tree ensembles ready for scoring, each with the nodes of all its trees, in the order of tree_no.

    ``ensembles`` has product, mode, model_id, feature_cols, base and use_log1p.  An ensemble without
    trees scores its base.  Only the trees of these ensembles are gathered, one row of bounded size for each.
    """
    fields = {"node_feature": "feature", "node_left": "left_node", "node_right": "right_node", "node_value": "value"}
    gathered = (trees.join(ensembles.select("model_id"), "model_id", "left_semi").groupBy("model_id")
                .agg(F.sort_array(F.collect_list(F.struct("tree_no", *fields.values()))).alias("t"))
                .select("model_id", F.transform("t", lambda t: F.size(t["feature"])).alias("tree_sizes"),
                        *(F.flatten(f"t.{field}").alias(name) for name, field in fields.items())))
    return ensembles.join(gathered, "model_id", "left").select(
        "product", "mode", "model_id", feature_positions(F.col("feature_cols"), VECTOR_NAMES).alias("positions"),
        F.col("base").alias("intercept"), F.lit(None).cast("array<double>").alias("coef"),
        F.coalesce("use_log1p", F.lit(False)).alias("use_log1p"), *NODE_COLUMNS)


class Models:
    """The models of a batch of rows, scored together."""

    def __init__(self, rows: pd.DataFrame):
        self.count = np.arange(len(rows))
        self.intercept = rows["intercept"].to_numpy(float)
        self.use_log1p = rows["use_log1p"].to_numpy(bool)
        self.coef = padded(rows["coef"])
        # Column 0 of the values is always 0, for features that are unknown.
        self.positions = padded(rows["positions"], self.coef.shape[1], int)
        self.owner, self.roots = np.zeros(0, int), np.zeros(0, int)
        nodes = rows[rows["tree_sizes"].notna()]
        if len(nodes):
            places = np.flatnonzero(rows["tree_sizes"].notna())
            sizes = np.concatenate(list(nodes["tree_sizes"])).astype(int)
            self.owner = np.repeat(places, [len(s) for s in nodes["tree_sizes"]])
            self.roots = np.cumsum(sizes) - sizes
            feature, left, right, self.value = (np.concatenate(list(nodes[c])) for c in NODE_COLUMNS[1:])
            start = np.repeat(self.roots, sizes)
            self.leaf = feature < 0
            self.left, self.right = start + left, start + right
            self.column = self.positions[np.repeat(self.owner, sizes), np.where(self.leaf, 0, feature)]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """One prediction per row, from its feature values in the order of VECTOR_NAMES; values not finite count as 0."""
        known = np.column_stack([np.zeros(len(values)), np.where(np.isfinite(values), values, 0.0)])
        width = self.coef.shape[1]
        score = self.intercept + (known[self.count[:, None], self.positions[:, :width]] * self.coef).sum(axis=1)
        if len(self.roots):
            node, walking = self.roots.copy(), np.flatnonzero(~self.leaf[self.roots])
            while len(walking):
                at = node[walking]
                below = known[self.owner[walking], self.column[at]] < self.value[at]
                node[walking] = np.where(below, self.left[at], self.right[at])
                walking = walking[~self.leaf[node[walking]]]
            score = score + np.bincount(self.owner, self.value[node], len(values))
        score = np.where(self.use_log1p, np.expm1(score), score)
        return np.where(score > 0, score, 0.0)
