"""Which stored model version of a product forecasts its recent demand best.

No model is fitted again.  Every version predicts each test period from the
actual history before it, so a product's features are built once and joined to
all its versions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.feature_sets import CUSTOMER_FEATURES
from stockwise.operators.features import VECTOR_NAMES, next_step_columns
from stockwise.operators.scoring import Models, padded


def recent_inputs(series: DataFrame, split: DataFrame, customer: DataFrame | None = None, most: int | None = None) -> DataFrame:
    """Per product with a valid split: the actual values of its test periods and their features, one after the other.

    A period's features are known from the period before: its value stands in for the unknown one, and
    customer features repeat.  ``most`` is how many final periods of a series ``split`` tests at most.
    """
    in_order = Window.partitionBy("product").orderBy("ds")
    steps = next_step_columns(series).withColumn("period_index", F.row_number().over(in_order))
    if most is not None:
        # Feature rows are wide, so those too old to be tested go before any join; the first test needs the row before it.
        steps = steps.withColumn("too_old", F.lead("ds", most + 1).over(in_order).isNotNull()).where("NOT too_old")
    if customer is not None:
        steps = steps.join(customer.drop("mode"), ["product", "ds"], "left")
    values = F.array(*(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) if name in steps.columns else F.lit(0.0)
                       for name in VECTOR_NAMES))
    actual = series.select("product", F.col("ds").alias("next_ds"), F.col("y").alias("actual"))
    tested = split.where("error IS NULL").select("product", "n_test", "first_test_ds")
    rows = steps.select("product", "mode", "next_ds", values.alias("x")).join(tested, "product").where("next_ds >= first_test_ds")
    return (rows.join(actual, ["product", "next_ds"])
            .groupBy("product", "mode", "n_test").agg(F.sort_array(F.collect_list(F.struct("next_ds", "actual", "x"))).alias("r"))
            .select("product", "mode", "n_test", F.col("r.actual").alias("actual"), F.flatten("r.x").alias("x")))


def _errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        models, n_test = Models(batch), batch["n_test"].to_numpy()
        actual = padded(batch["actual"])
        values = padded(batch["x"]).reshape(len(batch), -1, len(VECTOR_NAMES))
        total = np.zeros(len(batch))
        with np.errstate(all="ignore"):
            for period in range(actual.shape[1]):
                error = (models.predict(values[:, period]) - actual[:, period]) ** 2
                total += np.where(period < n_test, error, 0.0)
        yield pd.DataFrame({**{c: batch[c].array for c in ("product", "mode", "learner", "trained_at", "model_id", "n_test")},
                            "rmse": np.sqrt(total / n_test)})


def score_versions(inputs: DataFrame, versions: DataFrame) -> DataFrame:
    """The error of every version (a row of ``scoring`` with learner and trained_at) over its product's test periods."""
    schema = "product string, mode string, learner string, trained_at timestamp_ntz, model_id long, n_test int, rmse double"
    return inputs.join(versions, ["product", "mode"]).mapInPandas(_errors, schema)


def champions(scores: DataFrame) -> DataFrame:
    """The version with the lowest error per product; of equal ones the one trained last, then the larger model_id."""
    order = F.struct(-F.col("rmse"), "trained_at", "model_id")
    return (scores.groupBy("product", "mode", "n_test")
            .agg(F.max_by(F.struct("learner", "model_id", "rmse"), order).alias("best"), F.count("*").cast("int").alias("n_candidates"))
            .select("product", "mode", "best.learner", "best.model_id", "n_candidates", "n_test", "best.rmse"))
