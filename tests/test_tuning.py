"""Choosing a ridge penalty per product on later periods."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.operators import training as tr
from stockwise.plans import training
from stockwise.plans.common import Context
from stockwise.session import BATCH_BYTES, BATCH_SETTING, Tables, new_output_path
from tests.conftest import sf_dir


def refit(X: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients and intercept by least squares, the penalty as extra rows that leave the intercept alone."""
    size = X.shape[1]
    rows = np.vstack([np.column_stack([X, np.ones(len(X))]), np.column_stack([np.sqrt(penalty) * np.eye(size), np.zeros(size)])])
    return np.linalg.lstsq(rows, np.append(y, np.zeros(size)), rcond=None)[0]


def test_scores_equal_separate_refits():
    draw = np.random.default_rng(5)
    X, penalties = draw.normal(size=(50, 4)), [0.01, 1.0, 100.0]
    y = X @ np.array([2.0, -1.0, 0.0, 0.5]) + 3 + draw.normal(size=50)
    want = []
    for penalty in penalties:
        errors = []
        for n in (20, 30, 40):
            model = refit(X[:n], y[:n], penalty)
            errors.append(np.sqrt(np.mean((X[n:n + 10] @ model[:-1] + model[-1] - y[n:n + 10]) ** 2)))
        want.append(np.mean(errors))
    assert np.allclose(tr.penalty_scores(X, y, [20, 30, 40], penalties), want)


def test_ties_go_to_the_largest_penalty():
    assert tr.choose_penalty(np.array([3.0, 2.0, 2.0 + 1e-7, 2.1])) == 2
    assert tr.choose_penalty(np.zeros(4)) == 3


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_one_penalty_per_product_is_chosen_and_its_model_stored(spark, sf):
    path = new_output_path(spark, "test-models")
    tuned = training.tune_ridge(spark, sf_dir(sf), output_path=path).toPandas()
    folds = training.cv_folds(spark, sf_dir(sf)).groupBy("product").agg(F.count("*").alias("n")).collect()
    assert tuned.groupby("product")["n_folds"].first().to_dict() == {r["product"]: r["n"] for r in folds}
    assert (tuned.groupby("product")["chosen"].sum() == 1).all() and (tuned.groupby("product").size() == len(tr.PENALTIES)).all()
    best = tuned[tuned["chosen"]].set_index("product")["cv_rmse"].to_dict()
    known = Tables(spark, sf_dir(sf)).saved_models.select("model_id")
    stored = spark.read.parquet(path).join(known, "model_id", "left_anti").collect()
    assert {r["barcode"]: r["cv_rmse"] for r in stored} == best
    assert all(len(r["coef"]) == len(r["feature_cols"]) for r in stored)
    # Scores do not depend on which other penalties are tried.
    alone = training.tune_ridge(spark, sf_dir(sf), penalties=(10.0,)).toPandas().set_index("product")["cv_rmse"]
    assert alone.to_dict() == tuned[tuned["penalty"] == 10].set_index("product")["cv_rmse"].to_dict()


def test_product_jobs_bound_the_batches_python_works_on(spark):
    before = spark.conf.get(BATCH_SETTING, None)
    try:
        spark.conf.unset(BATCH_SETTING)
        Context(spark, sf_dir())
        assert int(spark.conf.get(BATCH_SETTING)) == BATCH_BYTES
        spark.conf.set(BATCH_SETTING, "1000")
        Context(spark, sf_dir())
        assert spark.conf.get(BATCH_SETTING) == "1000"
    finally:
        spark.conf.unset(BATCH_SETTING) if before is None else spark.conf.set(BATCH_SETTING, before)
