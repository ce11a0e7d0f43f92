"""Backtest and accuracy-report jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import catalog as cat
from stockwise.operators import champions, customers, scoring
from stockwise.operators import evaluation as ev
from stockwise.operators import training as tr
from stockwise.operators.catalog import with_mode
from stockwise.plans.common import Context, customer_inputs, uses_customer_features
from stockwise.plans.training import train_products
from stockwise.session import new_output_path, write_parquet
from stockwise.sources import model_store

log = logging.getLogger(__name__)


def _current(ctx: Context) -> DataFrame:
    return ctx.current_models.withColumnRenamed("barcode", "product")


def backtest_results(ctx: Context, products: DataFrame, requested: int = 12,
                     models: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(split, per-period results) of walk-forward backtests for (product, mode) pairs."""
    s = ctx.series.join(products.select("product", "mode"), ["product", "mode"], "left_semi")
    split = tr.backtest_split(s, requested)
    models = _current(ctx).join(products.select("product", "mode"), ["product", "mode"], "left_semi") \
        if models is None else models
    cust = None
    if uses_customer_features(models):
        stats = customers.customer_period_stats(ctx.t.shipment_rows, ctx.lists)
        cust = customers.customer_features(s, stats)
    # Written once, as reports read the results several times.
    results = write_parquet(ev.run_backtests(ev.backtest_inputs(s, split, models, cust)), new_output_path(ctx.spark, "backtests"))
    return split, results


def backtest(spark: SparkSession, data_dir: str, requested: int = 12) -> DataFrame:
    """One-step-ahead predictions of each active product's test periods."""
    ctx = Context(spark, data_dir)
    _, results = backtest_results(ctx, ctx.assigned, requested)
    return results.where(F.col("error").isNull()).select("product", "mode", "ds", "actual", "yhat")


def _selection(ctx: Context, selection: str, n: int, seed: int) -> DataFrame:
    if selection == "top":
        chosen = cat.top_products(ctx.valid, n)
    elif selection == "random":
        chosen = cat.sample_products(ctx.valid, n, seed)
    else:
        raise ValueError(f"unknown selection {selection!r}")
    return with_mode(chosen.select("product"), ctx.lists)


def evaluation_run(ctx: Context, selection: str = "top", n: int = 20, seed: int = 42, test_periods: int = 12,
                   train_missing: bool = False) -> DataFrame:
    selected = _selection(ctx, selection, n, seed)
    models_before = _current(ctx)
    models = models_before
    if train_missing:
        missing = selected.join(models_before, ["product", "mode"], "left_anti")
        store = train_products(ctx, missing, new_output_path(ctx.spark, "training_runs"))
        models = model_store.model_defaults(model_store.current_models(store)).withColumnRenamed("barcode", "product")
    split, results = backtest_results(
        ctx, selected, test_periods,
        models.join(selected.select("product", "mode"), ["product", "mode"], "left_semi"))
    return ev.evaluation_report(selected, split, results, models_before)


def model_evaluation_report(spark: SparkSession, data_dir: str, selection: str = "top", n: int = 20,
                            seed: int = 42, test_periods: int = 12, train_missing: bool = False,
                            output_path: str | None = None) -> DataFrame:
    """Walk-forward evaluation of selected products, written as a CSV report with a header."""
    ctx = Context(spark, data_dir)
    report = evaluation_run(ctx, selection, n, seed, test_periods, train_missing)
    path = output_path or new_output_path(spark, "evaluation_report")
    table = write_parquet(report, f"{path}/table")
    table.write.option("header", True).csv(f"{path}/csv")
    log.info("evaluation summary: %s", ev.evaluation_summary(table).collect())
    log.info("best forecasts: %s", ev.best_forecasts(table).collect())
    return table


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode counts and mean accuracy of the default evaluation run."""
    return ev.evaluation_summary(evaluation_run(Context(spark, data_dir)))


def best_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-forecast products of the default evaluation run, failures apart."""
    return ev.best_forecasts(evaluation_run(Context(spark, data_dir)))


def champion_models(spark: SparkSession, data_dir: str, requested: int = 12) -> DataFrame:
    """The stored model version, of any kind, that forecasts each active product's recent demand best."""
    ctx = Context(spark, data_dir)
    products = ctx.assigned.select("product", "mode")
    linear = ctx.t.saved_models.withColumnRenamed("barcode", "product").join(products, ["product", "mode"], "left_semi")
    # A trend model is a line over the period index, whatever its log flag says.
    is_trend = F.col("learner") == "trend"
    linear = model_store.model_defaults(linear).withColumns({
        "feature_cols": F.when(is_trend, F.array(F.lit("period_index"))).otherwise(F.col("feature_cols")),
        "use_log1p": F.col("use_log1p") & ~is_trend})
    trees = model_store.ensemble_versions(ctx.t.saved_ensembles).join(products, ["product", "mode"], "left_semi")
    trees = trees.withColumn("learner", F.lit("boosted"))
    versions = scoring.linear_rows(linear).unionByName(scoring.ensemble_rows(trees, ctx.t.saved_trees))
    about = linear.select("model_id", "learner", "trained_at").unionByName(trees.select("model_id", "learner", "trained_at"))
    series = ctx.active_series
    named = linear.select("feature_cols").unionByName(trees.select("feature_cols"))
    inputs = champions.recent_inputs(series, tr.backtest_split(series, requested), customer_inputs(ctx, named, series),
                                     tr.most_tested(requested))
    return champions.champions(champions.score_versions(inputs, versions.join(about, "model_id")))
