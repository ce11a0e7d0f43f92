"""Customer features: distinct known customers and the largest customer's share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.calendar import period_label
from stockwise.functions.text import known_customer
from stockwise.operators.catalog import with_mode
from stockwise.operators.series import fill_gaps
from stockwise.operators.training import spread
from stockwise.sources.shipments import valid_shipments

CUSTOMER_STAT_COLUMNS = ("cust_unique", "cust_top_share")


def _known(shipment_rows: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Valid shipment rows of known customers: product, mode, period label ``ds``, customer and quantity.

    A customer seldom orders a product twice on a day, so summing per day first would hold nearly every
    row in memory and save none.
    """
    rows = valid_shipments(shipment_rows, (known_customer("customer_id").alias("customer"),)).where("customer IS NOT NULL")
    return with_mode(rows, key_lists).select("product", "mode", period_label(F.col("day"), F.col("mode")).alias("ds"), "customer", "qty")


def customer_period_stats(shipment_rows: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Per product and period with known customers: their count and the top share.

    Quantities are summed per customer first, then per period.  Rows are dealt out by product, period and
    customer before they are summed: a task holds only its share of the customers, however much of the log
    one task reads, and a large product is spread over many tasks.
    """
    per_customer = (
        spread(_known(shipment_rows, key_lists), "product", "ds", "customer")
        .groupBy("product", "mode", "ds", "customer").agg(F.sum("qty").alias("q"))
    )
    return per_customer.groupBy("product", "mode", "ds").agg(
        F.count(F.lit(1)).cast("double").alias("cust_unique"),
        F.coalesce(F.try_divide(F.max("q"), F.sum("q")), F.lit(0.0)).alias("cust_top_share"),
    )


def customer_features(series: DataFrame, stats: DataFrame) -> DataFrame:
    """The four customer features on every series row.

    The customer span runs from a product's first to its last period with
    known customers; rolling means (4 weeks or 3 months, current included)
    are taken on that span with missing periods as 0, before joining onto
    the series.  Outside the span all four are 0.
    """
    span = fill_gaps(stats, CUSTOMER_STAT_COLUMNS)
    w = Window.partitionBy("product").orderBy("ds")
    weekly = F.col("mode") == "weekly"
    rolled = span.select(
        "product", "ds", *CUSTOMER_STAT_COLUMNS,
        *[F.when(weekly, F.avg(c).over(w.rowsBetween(-3, 0)))
          .otherwise(F.avg(c).over(w.rowsBetween(-2, 0))).alias(f"{c}_roll")
          for c in ("cust_unique", "cust_top_share")],
    )
    cols = ("cust_unique", "cust_top_share", "cust_unique_roll", "cust_top_share_roll")
    return (
        series.join(rolled, ["product", "ds"], "left")
        .select("product", "mode", "ds", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])
    )


def approx_customer_counts(shipment_rows: DataFrame, key_lists: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct known customers per product and period.

    One level of aggregation with mergeable HyperLogLog sketches.  A sketch grows with the customers it has
    seen, from a few bytes to 2 ** ``lg_config_k``, so the many products with few customers take little
    memory; the default's relative standard deviation is below 1%.  Rows are dealt out first, as for the
    exact statistics.
    """
    return (
        spread(_known(shipment_rows, key_lists), "product", "ds", "customer")
        .groupBy("product", "mode", "ds")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer", lg_config_k)).cast("double").alias("approx_customers"))
    )
