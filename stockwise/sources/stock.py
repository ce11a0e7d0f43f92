"""Stock sources: periodic stock counts and the flat bill of materials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.numeric import non_negative_or_zero, number_or_zero


def _latest_count() -> Column:
    """Of a group of counts the latest one, the one with the smallest id on ties."""
    return F.max_by(
        F.struct("counted_at", "count_id", "on_hand"),
        F.struct(F.col("counted_at"), -F.col("count_id")),
    )


def current_stock(stock_counts: DataFrame, as_of: str) -> DataFrame:
    """Latest count of each product at or before ``as_of``; first count id on ties.

    ``max_by`` is a partial aggregate, so a product counted very often is
    reduced map-side before the shuffle.  Null and NaN stock become 0;
    negatives are kept.
    """
    return (
        stock_counts.where(F.col("counted_at") <= F.lit(as_of).cast("timestamp_ntz"))
        .groupBy("barcode")
        .agg(_latest_count().alias("c"))
        .select(
            "barcode",
            F.col("c.counted_at").alias("counted_at"),
            F.col("c.count_id").alias("count_id"),
            number_or_zero("c.on_hand").alias("on_hand"),
        )
    )


def counts_by_run(stock_counts: DataFrame, runs: Sequence[str]) -> DataFrame:
    """The counts that each of several runs takes its stock from: a product's latest one up to ``run_at``.

    All runs share one pass over the counts.  They are reduced to one row per product and run before a
    product's rows meet, so a product counted very often is no larger than the others.
    """
    times = F.array(*(F.lit(as_of).cast("timestamp_ntz") for as_of in runs))
    first_run = F.array_min(F.filter(times, lambda time: time >= F.col("counted_at")))
    latest = (stock_counts.withColumn("first_run", first_run).where("first_run IS NOT NULL")
              .groupBy("barcode", "first_run").agg(_latest_count().alias("c")))
    # A count holds until the first run that sees a later one.
    until = F.lead("first_run").over(Window.partitionBy("barcode").orderBy("first_run"))
    held = F.filter(times, lambda time: (time >= F.col("first_run")) & (F.col("until").isNull() | (time < F.col("until"))))
    return latest.withColumn("until", until).select("barcode", "c.*", F.explode(held).alias("run_at"))


def load_bom_parts(bom_parts: DataFrame) -> DataFrame:
    """The flat bill of materials, every row kept, bad or negative stock as 0."""
    return bom_parts.select(
        "barcode", "part_name", non_negative_or_zero("stock").alias("stock"))
