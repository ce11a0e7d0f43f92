"""The pooled demand model: better than the last value, blind to what it is tested on, stored and read back."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from stockwise.operators import pooled
from stockwise.operators.training import backtest_split
from stockwise.plans import training
from stockwise.session import new_output_path
from tests.conftest import sf_dir


def test_pooled_model_beats_the_last_value(spark):
    path = new_output_path(spark, "test-pooled")
    found = training.pooled_model(spark, sf_dir("sf0.01"), output_path=path).toPandas()
    ctx = training.Context(spark, sf_dir("sf0.01"))
    split = backtest_split(ctx.active_series, 12).where("error IS NULL")
    assert len(found) == split.agg(F.sum("n_test")).first()[0] and (found["yhat"] >= 0).all()
    off = lambda rows, c: np.sqrt(np.mean((np.log1p(rows[c]) - np.log1p(rows["actual"])) ** 2))
    for _, rows in found.groupby("mode"):
        assert off(rows, "yhat") < 0.95 * off(rows, "previous")
    # What is stored forecasts alike.
    rows = spark.read.parquet(f"{path}/rows/monthly").where("tested")
    again = pooled.predict_pooled(RandomForestRegressionModel.load(f"{path}/model/monthly"), rows).toPandas()
    both = found.merge(again, on=["product", "ds"])
    assert len(both) == len(again) and np.allclose(both["yhat_x"], both["yhat_y"])


def test_tested_values_do_not_reach_the_model(spark):
    ctx = training.Context(spark, sf_dir("sf0.001"))
    series, split = ctx.active_series, backtest_split(ctx.active_series, 12)
    first = split.select("product", "first_test_ds")
    changed = series.join(first, "product", "left").withColumn(
        "y", F.when(F.col("ds") >= F.col("first_test_ds"), F.col("y") * 9 + 5).otherwise(F.col("y"))).select(*series.columns)
    predicted = []
    for table in (series, series, changed):
        rows = pooled.pooled_rows(table, split, "monthly")
        # A product's first test period has only unchanged values before it.
        at = pooled.predict_pooled(pooled.fit_pooled(rows), rows).join(first, "product").where("ds = first_test_ds")
        predicted.append({r["product"]: r["yhat"] for r in at.collect()})
    assert predicted[0] and predicted[0] == predicted[1] == predicted[2]
