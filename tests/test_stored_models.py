"""Forecasts from stored trees and the choice among stored versions, against walks by hand; models are made up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.operators import champions, forecast, scoring
from stockwise.operators.training import backtest_split, most_tested
from stockwise.plans import evaluation, forecasting
from stockwise.sources import model_store
from tests.conftest import sf_dir

ENSEMBLE = ("model_id long, barcode string, mode string, feature_cols array<string>, n_features int, use_log1p boolean, "
            "base double, n_periods int, trained_at timestamp_ntz")
TREE = "model_id long, tree_no int, feature array<int>, left_node array<int>, right_node array<int>, value array<double>"
LINEAR = "product string, mode string, model_id long, learner string, feature_cols array<string>, intercept double, coef array<double>, use_log1p boolean"
DAY = dt.datetime(2025, 1, 1)


def walk(feature, left, right, value, x):
    node = 0
    while feature[node] >= 0:
        node = left[node] if x[feature[node]] < value[node] else right[node]
    return value[node]


def months(n, first=2022):
    return [dt.date(first + (i + 1) // 12, (i + 1) % 12 + 1, 1) - dt.timedelta(days=1) for i in range(n)]


@pytest.fixture(scope="module")
def series(spark):
    rows = [("a", "monthly", ds, y) for ds, y in zip(months(20), [float(i * 7 % 11) for i in range(20)])]
    rows += [("b", "monthly", ds, y) for ds, y in zip(months(3), [4.0, 0.0, 9.0])]
    return spark.createDataFrame(rows, "product string, mode string, ds date, y double")


@pytest.fixture(scope="module")
def trees():
    # Splits on lag_1, then on an unknown name or lag_2; a stump on lag_1; a single leaf.
    return [(1, 0, [0, 1, 2, -1, -1, -1, -1], [1, 3, 5, -1, -1, -1, -1], [2, 4, 6, -1, -1, -1, -1], [5.0, 0.5, 6.0, 1.5, 90.0, 2.25, -3.0]),
            (1, 2, [0, -1, -1], [1, -1, -1], [2, -1, -1], [8.0, 0.1, 4.0]), (1, 1, [-1], [-1], [-1], [0.7])]


def test_trees_equal_walks_by_hand(spark, series, trees):
    names = ["lag_1", "no_such_feature", "lag_2"]
    saved = [(1, "a", "monthly", names, 3, None, 2.0, 9, DAY), (7, "a", "monthly", names, 3, False, 0.0, 9, dt.datetime(2024, 1, 1)),
             (2, "b", "monthly", None, 17, True, 1.5, 9, DAY)]
    latest = model_store.latest_ensembles(spark.createDataFrame(saved, ENSEMBLE))
    want, history = [], [r["y"] for r in series.where("product = 'a'").orderBy("ds").collect()]
    for _ in range(6):
        x = [history[-1], 0.0, history[-2]]
        history.append(max(0.0, 2.0 + sum(walk(*t[2:], x) for t in trees)))
        want.append(history[-1])
    for order in (trees, trees[::-1]):
        rows = scoring.ensemble_rows(latest, spark.createDataFrame([*order, (7, 0, [-1], [-1], [-1], [99.0])], TREE))
        found = forecast.recursive_forecasts(forecast.forecast_inputs(series, rows, 6)).orderBy("product", "step").collect()
        assert [r["yhat"] for r in found[:6]] == pytest.approx(want)
        # Without trees, the base alone.
        assert [r["yhat"] for r in found[6:]] == pytest.approx([math.expm1(1.5)] * 6)
        assert {(r["product"], r["model_id"]) for r in found} == {("a", 1), ("b", 2)}
        shorter = forecast.recursive_forecasts(forecast.forecast_inputs(series, rows, 2)).orderBy("product", "step").collect()
        assert [r["yhat"] for r in shorter[:2]] == [r["yhat"] for r in found[:2]]


def test_champion_is_the_version_with_the_lowest_error(spark, series, trees):
    y = np.array([r["y"] for r in series.where("product = 'a'").orderBy("ds").collect()])
    linear = [("a", "monthly", 10, "ridge", ["lag_1"], 1.0, [0.5], False), ("a", "monthly", 11, "ridge", ["lag_1"], 1.0, [0.5], False),
              ("a", "monthly", 12, "ridge", ["lag_3"], 0.0, [1.0], False), ("a", "monthly", 13, "trend", ["period_index"], 5.0, [-0.1], False)]
    ensembles = model_store.ensemble_versions(spark.createDataFrame(
        [(1, "a", "monthly", ["lag_1", "none", "lag_2"], 3, False, 2.0, 9, DAY)], ENSEMBLE))
    split = backtest_split(series, 12).where("product = 'a'")
    n = split.first()["n_test"]
    at = range(len(y) - n, len(y))
    predictions = {10: [max(0, 1 + y[i - 1] / 2) for i in at], 12: [y[i - 3] for i in at], 13: [max(0, 5 - i / 10) for i in at],
                   1: [max(0, 2 + sum(walk(*t[2:], [y[i - 1], 0, y[i - 2]]) for t in trees)) for i in at]}
    predictions[11] = predictions[10]
    want = {k: float(np.sqrt(np.mean((np.array(p) - y[-n:]) ** 2))) for k, p in predictions.items()}
    rows = scoring.linear_rows(spark.createDataFrame(linear, LINEAR)).unionByName(
        scoring.ensemble_rows(ensembles, spark.createDataFrame(trees, TREE)))
    rows = rows.withColumns({"learner": F.lit("x"), "trained_at": F.lit(DAY).cast("timestamp_ntz")})
    scores = champions.score_versions(champions.recent_inputs(series, split), rows)
    assert {r["model_id"]: r["rmse"] for r in scores.collect()} == pytest.approx(want)
    best = min(want, key=lambda k: (want[k], -k))
    found = champions.champions(scores).collect()
    assert [(r["model_id"], r["n_candidates"], r["n_test"]) for r in found] == [(best, 5, n)]
    # One that is worse changes only the number of candidates.
    fewer = champions.champions(scores.where(f"model_id = {best} OR rmse > {want[best]}")).first()
    assert (fewer["model_id"], fewer["rmse"]) == (best, found[0]["rmse"])


@pytest.mark.parametrize("requested", [1, 7, 12])
def test_rows_too_old_to_be_tested_are_not_needed(spark, series, requested):
    longer = series.unionByName(spark.createDataFrame([("c", "monthly", ds, 3.0 * i) for i, ds in enumerate(months(40))], series.schema))
    split, most = backtest_split(longer, requested), most_tested(requested)
    assert all((row["n_test"] or 0) <= most for row in split.collect())
    found, expected = (sorted(map(str, champions.recent_inputs(longer, split, None, n).collect())) for n in (most, None))
    assert len(found) == 2 and found == expected


def test_jobs_over_the_stored_tables(spark):
    data = sf_dir("sf0.001")
    rows = forecasting.boosted_forecast(spark, data).collect()
    assert rows and all(r["yhat"] >= 0 for r in rows)
    assert len({(r["product"], r["step"]) for r in rows}) == len(rows)
    best = evaluation.champion_models(spark, data).collect()
    assert len({r["product"] for r in best}) == len(best) and {"ridge", "boosted"} <= {r["learner"] for r in best}
