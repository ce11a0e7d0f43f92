"""One demand model per mode for the whole catalogue, trained by Spark across all products at once.

Products differ widely in size, so the model learns how far a period's demand
lies above or below the product's recent level, on a log scale, from how its
earlier demand lay and from the calendar.  A product with a short history
profits from what the others show.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.feature_sets import MONTHLY_FEATURES, WEEKLY_FEATURES
from stockwise.operators.features import next_step_columns

SCHEMA = "product string, mode string, ds date, actual double, yhat double, previous double"
# The recent level that demand is measured against.
LEVEL = {"weekly": "rolling_mean_8", "monthly": "rolling_mean_3"}


def pooled_rows(series: DataFrame, split: DataFrame, mode: str) -> DataFrame:
    """One row per product and period after its first: features known before the period, its demand, and whether it is tested.

    ``split`` names each product's first test period; products with an error there are left out.
    """
    names = WEEKLY_FEATURES if mode == "weekly" else MONTHLY_FEATURES
    in_order = Window.partitionBy("product").orderBy("ds")
    actual = series.where(F.col("mode") == mode).withColumn("actual", F.lead("y").over(in_order))
    steps = next_step_columns(series.where(F.col("mode") == mode)).join(actual.select("product", "ds", "actual"), ["product", "ds"])
    level = F.log1p(F.col(LEVEL[mode]))
    sizes = [n for n in names if n.startswith(("lag_", "rolling_"))]
    features = [level.alias("level"), *((F.log1p(F.col(n)) - level).alias(n) for n in sizes),
                *(F.col(n).cast("double").alias(n) for n in names if n not in sizes)]
    rows = steps.join(split.where("error IS NULL").select("product", "first_test_ds"), "product").where("actual IS NOT NULL").select(
        "product", "mode", F.col("next_ds").alias("ds"), "actual", F.col("y").alias("previous"),
        (F.col("next_ds") >= F.col("first_test_ds")).alias("tested"), (F.log1p("actual") - level).alias("label"), *features)
    assembler = VectorAssembler(inputCols=["level", *names], outputCol="features", handleInvalid="keep")
    return assembler.transform(rows).select("product", "mode", "ds", "actual", "previous", "tested", "label", "level", "features")


def fit_pooled(rows: DataFrame, seed: int = 42) -> RandomForestRegressionModel:
    """Fit a mode's model on the periods that are not tested.

    Rows are dealt and ordered by their keys, so the same data and seed give the same trees.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    training = rows.where("NOT tested").repartition(parts, "product").sortWithinPartitions("product", "ds")
    forest = RandomForestRegressor(numTrees=60, maxDepth=8, minInstancesPerNode=5, subsamplingRate=0.7, featureSubsetStrategy="onethird",
                                   maxBins=64, seed=seed)
    return forest.fit(training)


def predict_pooled(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    """The model's prediction for every row, never below 0: product, mode, ds, actual, yhat and previous."""
    yhat = F.greatest(F.expm1(F.col("prediction") + F.col("level")), F.lit(0.0))
    return model.transform(rows).select("product", "mode", "ds", "actual", yhat.alias("yhat"), "previous")
