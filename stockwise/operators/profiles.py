"""Customer counts and order sizes for any range of days, from stored daily summaries.

A day's summary of a product holds sketches of its customers and quantities.
Sketches of several days merge into one for the range, so a range is answered
without the shipments, and a product with very many of them is summed up before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.text import known_customer
from stockwise.operators.series import IQR_MULTIPLIER, MIN_IQR
from stockwise.sources.shipments import valid_shipments

# Customer sketches of 2**14 registers are off by 0.8 % on average.
CUSTOMER_BITS = 14
# Quantile sketches of this size are off by about 0.3 % in rank, before and after merging.
QUANTITY_SIZE = 800


def daily_summaries(shipment_rows: DataFrame) -> DataFrame:
    """Per product and day with valid shipments: their number, sum, and sketches of customers and quantities."""
    rows = valid_shipments(shipment_rows, (known_customer("customer_id").alias("customer"),))
    return rows.groupBy("product", "day").agg(
        F.count("*").alias("n_rows"), F.sum("qty").alias("quantity"),
        F.hll_sketch_agg("customer", CUSTOMER_BITS).alias("customers"), F.kll_sketch_agg_double("qty", QUANTITY_SIZE).alias("quantities"))


def range_profile(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """A row per range (first and last day, both included) and product with shipments in it.

    n_rows and quantity are exact; customers (distinct known ones), the quartiles and the outlier cap
    made from them are estimates.
    """
    bounds = F.array(*(F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in ranges))
    inside = F.filter(bounds, lambda r: F.col("day").between(r["first_day"], r["last_day"]))
    merged = summaries.select("*", F.inline(inside)).groupBy("first_day", "last_day", "product").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("quantity").alias("quantity"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"),
        F.kll_merge_agg_double("quantities").alias("quantities"))
    low, high = (F.kll_sketch_get_quantile_double("quantities", F.lit(p)) for p in (0.25, 0.75))
    cap = F.col("q75") + IQR_MULTIPLIER * F.greatest(F.col("q75") - F.col("q25"), F.lit(MIN_IQR))
    return merged.withColumns({"q25": low, "q75": high}).select(
        "first_day", "last_day", "product", "n_rows", "quantity", "customers", "q25", "q75", cap.alias("cap"))
