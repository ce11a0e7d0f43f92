"""Training jobs: one ridge model per product, and the batches that keep the model table current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise import AS_OF_DEFAULT
from stockwise.feature_sets import MONTHLY_FEATURES, WEEKLY_FEATURES
from stockwise.operators import pooled
from stockwise.operators import series as ser
from stockwise.operators import training as tr
from stockwise.plans.common import Context
from stockwise.session import new_output_path, write_parquet
from stockwise.sources import model_store


def _products(ctx: Context, products: DataFrame | None = None) -> DataFrame:
    return ctx.assigned if products is None else products


def training_input(ctx: Context, products: DataFrame | None = None) -> DataFrame:
    """Per product: capped feature matrix, capped target and log flag."""
    products = _products(ctx, products)
    s = ctx.series.join(products.select("product", "mode"), ["product", "mode"], "left_semi")
    capped = ser.capped_series(s)
    flags = ser.log_transform_flags(capped)
    return tr.training_rows(capped, flags, products)


def model_rows(fitted: DataFrame, as_of: str) -> DataFrame:
    """Fitted ridge models as rows of the model table (ids are given on saving)."""
    cv_rmse = F.col("cv_rmse") if "cv_rmse" in fitted.columns else F.lit(None).cast("double")
    return fitted.select(
        F.col("product").alias("barcode"), "mode", F.lit("ridge").alias("learner"), "feature_cols", "use_log1p", "intercept", "coef",
        "n_periods", cv_rmse.alias("cv_rmse"), F.lit(as_of).cast("timestamp_ntz").alias("trained_at"))


def train_ridge(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                output_path: str | None = None) -> DataFrame:
    """Fit one ridge regression per active product and store it in the model table.

    A product without any dated shipment has nothing to fit: its row has no periods and no coefficients.
    """
    ctx = Context(spark, data_dir, as_of)
    fitted = write_parquet(tr.train_ridge(training_input(ctx)), new_output_path(spark, "ridge_fits"))
    store = model_store.upsert_models(ctx.t.saved_models, model_rows(fitted.where("error IS NULL"), as_of))
    store.write.parquet(output_path or new_output_path(spark, "model_store"))
    names = F.when(F.col("mode") == "weekly", F.array(*map(F.lit, WEEKLY_FEATURES))).otherwise(F.array(*map(F.lit, MONTHLY_FEATURES)))
    return ctx.assigned.select("product", "mode").join(fitted, ["product", "mode"], "left").select(
        "product", "mode", F.coalesce("feature_cols", names).alias("feature_cols"), F.coalesce("use_log1p", F.lit(False)).alias("use_log1p"),
        "intercept", "coef", F.coalesce("n_periods", F.lit(0)).alias("n_periods"))


def tune_ridge(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT, penalties: tuple[float, ...] = tr.PENALTIES,
               output_path: str | None = None) -> DataFrame:
    """Find each active product's best ridge penalty on later periods; the model refitted with it is stored."""
    ctx = Context(spark, data_dir, as_of)
    folds = tr.cv_folds(ctx.series.join(ctx.assigned, ["product", "mode"], "left_semi"))
    tuned = write_parquet(tr.tune_ridge(training_input(ctx), folds, penalties), new_output_path(spark, "ridge_tuning"))
    store = model_store.upsert_models(ctx.t.saved_models, model_rows(tuned.where("chosen"), as_of))
    store.write.parquet(output_path or new_output_path(spark, "model_store"))
    return tuned.select("product", "mode", "penalty", "n_folds", "cv_rmse", "chosen")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window validation folds of each active product's series."""
    ctx = Context(spark, data_dir)
    return tr.cv_folds(ctx.series.join(ctx.assigned, ["product", "mode"], "left_semi"))


def backtest_split(spark: SparkSession, data_dir: str, requested: int = 12) -> DataFrame:
    """Test periods of a walk-forward backtest per active product, or why it cannot run."""
    ctx = Context(spark, data_dir)
    # Products without any dated shipment have no series, and an error row.
    return tr.backtest_split(ctx.assigned.join(ctx.series, ["product", "mode"], "left"), requested)


def due_products(ctx: Context, age_days: int = 30) -> DataFrame:
    """Active products whose model in their mode is missing or ``age_days`` old."""
    models = ctx.current_models
    due = model_store.models_due(models, ctx.as_of, age_days)
    fresh = models.join(due, ["barcode", "mode"], "left_anti").select(F.col("barcode").alias("product"), "mode")
    return ctx.assigned.select("product", "mode").join(fresh, ["product", "mode"], "left_anti")


def training_summary(ctx: Context, statuses: DataFrame, first_failed: int = 100) -> DataFrame:
    """Counts of a training run: shipped, active, trained and failed products, and the first failed keys."""
    failed = statuses.where("status = 'error'").select("product").orderBy("product").limit(first_failed)
    rows = (ctx.catalog.select("product", F.lit("total").alias("kind"))
            .unionByName(ctx.active.select("product", F.lit("active").alias("kind")))
            .unionByName(statuses.select("product", F.col("status").alias("kind")))
            .unionByName(failed.select("product", F.lit("named").alias("kind"))))
    kind = F.col("kind")
    return rows.agg(F.count_if(kind == "total").alias("total_products"), F.count_if(kind == "active").alias("target_products"),
                    F.count_if(kind == "ok").alias("trained"), F.count_if(kind == "error").alias("failed"),
                    F.array_sort(F.collect_list(F.when(kind == "named", F.col("product")))).alias("failed_keys"))


def train_products(ctx: Context, products: DataFrame, run_dir: str) -> DataFrame:
    """Fit and store a model for each of the given products; returns the model table after the run.

    Written under ``run_dir``: ``fits``, ``status`` (a row per product), ``summary`` and ``models``.  A
    product whose fit fails, or that has no series, keeps its old model, and the others go on.
    """
    fits = write_parquet(tr.train_ridge(training_input(ctx, products)), f"{run_dir}/fits")
    tried = products.select("product", "mode").join(fits.withColumn("fitted", F.lit(True)), ["product", "mode"], "left")
    error = F.when(F.col("fitted").isNull(), F.lit("product has no demand series")).otherwise(F.col("error"))
    statuses = write_parquet(tried.select(
        "product", "mode", F.lit("ridge").alias("learner"), F.coalesce("n_periods", F.lit(0)).alias("n_periods"), "use_log1p",
        F.when(error.isNull(), "ok").otherwise("error").alias("status"), error.alias("error")), f"{run_dir}/status")
    training_summary(ctx, statuses).write.parquet(f"{run_dir}/summary")
    return write_parquet(model_store.upsert_models(ctx.t.saved_models, model_rows(fits.where("error IS NULL"), ctx.as_of)), f"{run_dir}/models")


def pooled_model(spark: SparkSession, data_dir: str, requested: int = 12, seed: int = 42, output_path: str | None = None) -> DataFrame:
    """One model per mode over the whole catalogue, tested on each product's last periods; the models are stored."""
    ctx = Context(spark, data_dir)
    series, path = ctx.active_series, output_path or new_output_path(spark, "pooled_models")
    split = write_parquet(tr.backtest_split(series, requested), f"{path}/split")
    results = []
    for mode in ("weekly", "monthly"):
        rows = write_parquet(pooled.pooled_rows(series, split, mode), f"{path}/rows/{mode}")
        # A mode without any product has nothing to learn from, and no rows.
        if not rows.isEmpty():
            model = pooled.fit_pooled(rows, seed)
            model.save(f"{path}/model/{mode}")
            results.append(pooled.predict_pooled(model, rows.where("tested")))
    return reduce(DataFrame.unionByName, results, spark.createDataFrame([], pooled.SCHEMA))
