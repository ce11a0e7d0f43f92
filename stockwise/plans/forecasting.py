"""Forecast, cover and parts-depletion jobs built on the stored models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise import AS_OF_DEFAULT
from stockwise.operators import bom, depletion, features, scoring
from stockwise.operators import forecast as fc
from stockwise.operators.catalog import with_mode
from stockwise.plans.common import Context, consumption, customer_inputs, models_of
from stockwise.session import new_output_path, write_parquet
from stockwise.sources.model_store import latest_ensembles
from stockwise.sources.stock import load_bom_parts

log = logging.getLogger(__name__)


def future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six months of recursive forecasts from each active product's current ridge model."""
    ctx = Context(spark, data_dir)
    ridge = models_of(ctx, "ridge")
    s = ctx.series.join(ridge.select("product", "mode"), ["product", "mode"], "left_semi")
    return fc.linear_forecast(s, ridge, 6, customer_inputs(ctx, ridge, s))


def boosted_forecast(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Recursive forecasts from each active product's latest stored tree ensemble."""
    ctx = Context(spark, data_dir)
    models = latest_ensembles(ctx.t.saved_ensembles).join(ctx.assigned.select("product", "mode"), ["product", "mode"], "left_semi")
    s = ctx.series.join(models.select("product", "mode"), ["product", "mode"], "left_semi")
    rows = scoring.ensemble_rows(models, ctx.t.saved_trees)
    inputs = fc.forecast_inputs(s, rows, months, customer_inputs(ctx, models, s))
    return fc.recursive_forecasts(inputs).select("product", "mode", "model_id", "step", "ds", "yhat")


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six months of forecasts from one-feature trend models."""
    ctx = Context(spark, data_dir)
    trend = models_of(ctx, "trend")
    s = ctx.series.join(trend.select("product", "mode"), ["product", "mode"], "left_semi")
    return fc.trend_forecast(s, trend, 6)


def consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One- and six-month forecast consumption of every active product."""
    return consumption(Context(spark, data_dir))


def fitted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample fit of each current ridge model over its product's whole history."""
    ctx = Context(spark, data_dir)
    ridge = models_of(ctx, "ridge")
    s = ctx.series.join(ridge.select("product", "mode"), ["product", "mode"], "left_semi")
    inputs = features.model_inputs(s, customer_inputs(ctx, ridge, s), ridge.withColumnRenamed("product", "barcode"))
    return fc.fitted_history(inputs, ridge)


def product_cover(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Months and days of product stock left at forecast consumption."""
    ctx = Context(spark, data_dir, as_of)
    return depletion.product_cover(ctx.assigned, ctx.stock, consumption(ctx))


def low_stock_products(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Products with less than one month of cover."""
    return depletion.low_stock_products(product_cover(spark, data_dir, as_of))


def _bom(ctx: Context) -> DataFrame:
    t = ctx.t
    return bom.route_bom(t.product_assemblies, t.assembly_components, t.item_links, t.item_stock, ctx.lists)


def resolve_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of each product through its first manufacturing assembly."""
    t = Context(spark, data_dir).t
    return bom.resolve_bom(t.product_assemblies, t.assembly_components)


def route_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of every product from the item-stock system or its assembly."""
    return _bom(Context(spark, data_dir))


def products_without_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products that have no parts."""
    ctx = Context(spark, data_dir)
    return bom.products_without_bom(ctx.active, _bom(ctx))


def depletion_table(ctx: Context, cons: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    cons = consumption(ctx) if cons is None else cons
    parts = _bom(ctx) if parts is None else parts
    return depletion.parts_depletion(parts, ctx.assigned, ctx.stock, cons, ctx.as_of)


def parts_depletion(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Days until each part of each product runs out, on both horizons."""
    return depletion_table(Context(spark, data_dir, as_of))


def parts_alerts(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Warnings and shortage alerts per part and horizon."""
    return depletion.parts_alerts(parts_depletion(spark, data_dir, as_of))


def alert_level(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """One alert level per product and trimmed part name."""
    ctx = Context(spark, data_dir, as_of)
    lv = depletion.alert_levels(depletion_table(ctx).join(ctx.active, "product", "left_semi"))
    return lv.select("product", "part_name", "level", "supply", "days_6m", "days_1m")


def stock_status_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Every part of every active product labelled OK, at risk or unknown."""
    ctx = Context(spark, data_dir, as_of)
    return depletion.stock_status_report(depletion_table(ctx).join(ctx.active, "product", "left_semi"))


def csv_parts_outlook(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Parts table of the file-based service with fixed 180/30-day horizons."""
    ctx = Context(spark, data_dir, as_of)
    return depletion.csv_parts_outlook(load_bom_parts(ctx.t.bom_parts), ctx.assigned, ctx.stock, consumption(ctx))


def parts_depletion_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                           output_path: str | None = None) -> DataFrame:
    """Per-product parts answer as nested documents, written one JSON document per product."""
    ctx = Context(spark, data_dir, as_of)
    dep = depletion_table(ctx)
    report = depletion.parts_depletion_report(ctx.assigned, ctx.stock, dep, depletion.parts_alerts(dep))
    path = output_path or new_output_path(spark, "parts_depletion_report")
    report.write.json(path)
    return spark.read.schema(report.schema).json(path)


def default_requests(ctx: Context) -> DataFrame:
    """Requested keys when none are given: every shipped product and every listed key."""
    return ctx.catalog.unionByName(ctx.lists.select("product")).distinct()


def batch_outlook(spark: SparkSession, data_dir: str, requested: list[str] | DataFrame | None = None,
                  months: int = 6, as_of: str = AS_OF_DEFAULT, output_path: str | None = None) -> DataFrame:
    """n-month consumption, stock and horizons of cover for requested products.

    Known keys are shipped products, excluded or not; unknown keys become
    error rows.  The outlook is written once and the counts of successful
    and failed requests are reported from the written table.
    """
    ctx = Context(spark, data_dir, as_of)
    if requested is None:
        req = default_requests(ctx)
    elif isinstance(requested, DataFrame):
        req = requested.select("product").distinct()
    else:
        req = spark.createDataFrame([(k,) for k in dict.fromkeys(requested)], "product string")
    known = with_mode(req.join(ctx.catalog, "product", "left_semi"), ctx.lists)
    cons = consumption(ctx, known, months)
    ok = (known.join(cons.select("product", F.col("c6").alias("consumption")), "product", "left")
          .join(ctx.stock.select(F.col("barcode").alias("product"), "on_hand"), "product", "left")
          .select("product", F.lit(True).alias("ok"), "mode",
                  F.coalesce("consumption", F.lit(0.0)).alias("consumption"),
                  F.coalesce("on_hand", F.lit(0.0)).alias("stock")))
    ok = ok.withColumn("horizons_left", F.when(F.col("consumption") > 0, F.col("stock") / F.col("consumption"))
                       .otherwise(F.lit(depletion.UNBOUNDED_COVER))).withColumn("error", F.lit(None).cast("string"))
    bad = req.join(ctx.catalog, "product", "left_anti").select(
        "product", F.lit(False).alias("ok"), F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("double").alias("consumption"), F.lit(None).cast("double").alias("stock"),
        F.lit(None).cast("double").alias("horizons_left"),
        F.concat(F.lit("unknown product: "), F.col("product")).alias("error"))
    written = write_parquet(ok.unionByName(bad), output_path or new_output_path(spark, "batch_outlook"))
    counts = outlook_counts(written).first()
    log.info("batch outlook: %d succeeded, %d failed", counts["succeeded"], counts["failed"])
    return written


def outlook_counts(outlook: DataFrame) -> DataFrame:
    """Counts of successful and failed requests of a batch outlook."""
    return outlook.agg(F.count_if("ok").alias("succeeded"), F.count_if(~F.col("ok")).alias("failed"))
