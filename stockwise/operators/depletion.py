"""Days of product and part stock left at forecast consumption, and alert levels.

All operators take consumption (``c1``, ``c6``) as an input table, so they
work with any forecaster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.calendar import calendar_days
from stockwise.functions.numeric import number_or_zero, round_half_away
from stockwise.functions.text import utrim

UNBOUNDED_COVER = 9999.0  # cover reported when there is stock but no forecast demand
ALERT_DAYS_6M, ALERT_DAYS_1M = 180, 30
FIXED_DAYS_6M, FIXED_DAYS_1M = 180, 30


def product_cover(products: DataFrame, stock: DataFrame, cons: DataFrame) -> DataFrame:
    """Months and days of stock left: null without model or stock row, 0 when out, 9999 without demand."""
    df = (
        products.select("product", "mode")
        .join(stock.select(F.col("barcode").alias("product"), "on_hand"), "product", "left")
        .join(cons.select("product", "has_model", "c1"), "product", "left")
    )
    no_data = ~F.coalesce("has_model", F.lit(False)) | F.col("on_hand").isNull()
    ratio = F.col("on_hand") / F.col("c1")

    def special(regular):
        return (F.when(no_data, F.lit(None))
                .when(F.col("on_hand") <= 0, F.lit(0.0))
                .when(F.col("c1") <= 0, F.lit(UNBOUNDED_COVER))
                .otherwise(regular)).cast("double")
    return (df.withColumn("months_left", special(ratio))
            .withColumn("days_left", special(F.lit(30.0) * ratio))
            .select("product", "mode", "on_hand", "c1", "months_left", "days_left"))


def low_stock_products(cover: DataFrame) -> DataFrame:
    """Products whose stock covers less than one month (stock-outs included)."""
    return cover.where(F.col("months_left").isNotNull() & (F.col("months_left") < 1)).select(
        "product", "mode", "on_hand", "months_left")


def parts_depletion(bom: DataFrame, products: DataFrame, stock: DataFrame, cons: DataFrame,
                    as_of: str) -> DataFrame:
    """Days until each part of each product runs out, on 6-month and 1-month consumption.

    supply = product stock + part stock; days = supply / consumption *
    calendar days of the horizon from ``as_of``; null without consumption.
    A part shared by several products counts in full for each.
    """
    d6 = calendar_days(F.lit(as_of).cast("timestamp_ntz"), 6)
    d1 = calendar_days(F.lit(as_of).cast("timestamp_ntz"), 1)
    df = (
        bom.select(F.col("barcode").alias("product"), "part_name", "part_stock")
        .join(products.select("product", "mode"), "product")
        .join(stock.select(F.col("barcode").alias("product"), "on_hand"), "product", "left")
        .join(cons.select("product", "c1", "c6"), "product", "left")
        .select("product", "mode", "part_name",
                F.coalesce("on_hand", F.lit(0.0)).alias("on_hand"),
                number_or_zero("part_stock").alias("part_stock"),
                F.coalesce("c1", F.lit(0.0)).alias("c1"), F.coalesce("c6", F.lit(0.0)).alias("c6"))
        .withColumn("supply", F.col("on_hand") + F.col("part_stock"))
    )
    return df.select(
        "product", "mode", "part_name", "on_hand", "part_stock", "supply", "c1", "c6",
        F.when(F.col("c6") > 0, F.col("supply") / F.col("c6") * d6).alias("days_6m"),
        F.when(F.col("c1") > 0, F.col("supply") / F.col("c1") * d1).alias("days_1m"),
    )


def parts_alerts(depletion: DataFrame) -> DataFrame:
    """Warnings (no consumption basis) and alerts (within the horizon) per part and horizon."""
    def entry(horizon, days, limit):
        kind = (F.when(F.col(days).isNull(), F.lit("warning"))
                .when(F.col(days) <= limit, F.lit("alert")))
        return F.when(kind.isNotNull(), F.struct(F.lit(horizon).alias("horizon"), kind.alias("kind"),
                                                  F.col(days).alias("days")))
    items = F.array_compact(F.array(entry("6month", "days_6m", ALERT_DAYS_6M),
                                    entry("1month", "days_1m", ALERT_DAYS_1M)))
    return depletion.select("product", "part_name", F.explode(items).alias("a")).select(
        "product", "part_name", "a.horizon", "a.kind", "a.days")


def level_column() -> F.Column:
    return (F.when(F.col("days_1m") <= ALERT_DAYS_1M, F.lit("1month"))
            .when(F.col("days_6m") <= ALERT_DAYS_6M, F.lit("6month")))


def alert_levels(depletion: DataFrame) -> DataFrame:
    """One level per (product, trimmed part name), keeping the chosen row's figures.

    Several rows of a key take the most urgent level and, within it, the
    smallest supply.  ``max_by`` keeps this a partial aggregate.
    """
    df = depletion.withColumn("part_name", utrim("part_name")).withColumn("level", level_column())
    urgency = F.when(F.col("level") == "1month", 2).when(F.col("level") == "6month", 1).otherwise(0)
    order = F.struct(urgency, -F.col("supply"), -F.coalesce("days_1m", F.lit(0.0)),
                     -F.coalesce("days_6m", F.lit(0.0)), -F.col("part_stock"))
    chosen = F.max_by(F.struct("level", "supply", "days_6m", "days_1m", "on_hand", "part_stock", "mode"),
                      order)
    return (
        df.groupBy("product", "part_name").agg(chosen.alias("r"))
        .select("product", "part_name", "r.level", "r.supply", "r.days_6m", "r.days_1m",
                "r.on_hand", "r.part_stock", "r.mode")
    )


def stock_status_report(depletion: DataFrame) -> DataFrame:
    """Every part labelled OK, at risk or unknown per horizon, days to one decimal."""
    def status(days, limit):
        return (F.when(F.col(days).isNull(), F.lit("unknown"))
                .when(F.col(days) <= limit, F.lit("at risk")).otherwise(F.lit("OK")))
    return depletion.select(
        "product", "part_name",
        round_half_away("days_6m", 1).alias("days_6m_1dp"), round_half_away("days_1m", 1).alias("days_1m_1dp"),
        status("days_6m", ALERT_DAYS_6M).alias("status_6m"), status("days_1m", ALERT_DAYS_1M).alias("status_1m"))


def csv_parts_outlook(parts: DataFrame, products: DataFrame, stock: DataFrame, cons: DataFrame) -> DataFrame:
    """The file-based service's parts table: fixed 180/30-day horizons, supply floored at 0."""
    df = (
        parts.select(F.col("barcode").alias("product"), "part_name", F.col("stock").alias("part_stock"))
        .join(products.select("product"), "product")
        .join(stock.select(F.col("barcode").alias("product"), "on_hand"), "product", "left")
        .join(cons.select("product", "c1", "c6"), "product", "left")
        .withColumn("supply", F.greatest(
            F.greatest(F.coalesce("on_hand", F.lit(0.0)), F.lit(0.0)) + F.col("part_stock"), F.lit(0.0)))
    )
    return df.select(
        "product", "part_name", "part_stock", "supply",
        round_half_away(F.when(F.col("c6") > 0, F.col("supply") / F.col("c6") * FIXED_DAYS_6M), 1).alias("days_6m"),
        round_half_away(F.when(F.col("c1") > 0, F.col("supply") / F.col("c1") * FIXED_DAYS_1M), 1).alias("days_1m"),
    )


def parts_depletion_report(products: DataFrame, stock: DataFrame, depletion: DataFrame,
                           alerts: DataFrame) -> DataFrame:
    """One nested document per product: stock, parts with days left, counts of warnings and alerts.

    A product's part list is bounded by its bill of materials, so it is
    collected per product.
    """
    parts = depletion.groupBy("product").agg(F.sort_array(F.collect_list(F.struct(
        "part_name", F.col("part_stock").alias("part_inventory"),
        F.col("days_6m").alias("days_6mo"), F.col("days_1m").alias("days_1mo")))).alias("parts"))
    counts = alerts.groupBy("product").agg(
        F.count_if(F.col("kind") == "warning").cast("int").alias("n_warnings"),
        F.count_if(F.col("kind") == "alert").cast("int").alias("n_alerts"))
    empty = F.array().cast(parts.schema["parts"].dataType)
    df = (
        products.select("product", "mode")
        .join(stock.select(F.col("barcode").alias("product"), "on_hand"), "product", "left")
        .join(parts, "product", "left")
        .join(counts, "product", "left")
    )
    has_parts = F.col("parts").isNotNull()
    return df.select(
        "product", "mode", F.coalesce("on_hand", F.lit(0.0)).alias("product_inventory"),
        F.coalesce("parts", empty).alias("parts"),
        F.coalesce("n_warnings", F.lit(0)).alias("n_warnings"),
        F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"),
        F.when(~has_parts, F.lit("no parts are registered for this product")).alias("note"))
