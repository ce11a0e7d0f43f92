"""Demand series: period totals, gap filling, outlier caps and the log decision.

A series is the long table ``product, mode, ds, y``.  Shipments are first
reduced to period totals (dealt out by product and day, so even a product that
holds a large share of all rows is spread over many tasks); only those totals
are shuffled by product.  A product's series is bounded by the calendar span
(about 52 weeks or 12 months per year), never by its number of shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.calendar import next_label, period_index, period_label
from stockwise.functions.numeric import positive
from stockwise.functions.text import is_blank
from stockwise.operators.catalog import with_mode
from stockwise.operators.training import spread
from stockwise.sources.shipments import valid_shipments

# Outlier cap: q75 + IQR_MULTIPLIER * max(q75 - q25, MIN_IQR), floored at 0.
IQR_MULTIPLIER = 1.5
MIN_IQR = 1e-6
# Recent history kept as forecast input.
TAIL_WEEKS, TAIL_MONTHS = 53, 13

def by_product():
    return Window.partitionBy("product")


def in_order():
    return Window.partitionBy("product").orderBy("ds")


def demand_with_mode(shipment_rows: DataFrame, key_lists: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid quantities per product and day (and ``keep`` columns), with mode and period label ``ds``.

    Every product with valid shipments is included, excluded or not.  Rows
    are dealt out by product and day before they are summed: few products ship
    twice on a day, so summing while reading would hold nearly every row a task
    reads.  The weekly list is joined to the daily totals.
    """
    valid = spread(valid_shipments(shipment_rows, keep), "product", "day")
    daily = valid.groupBy(*(c for c in valid.columns if c != "qty")).agg(F.sum("qty").alias("qty"))
    return (
        with_mode(daily, key_lists)
        .withColumn("ds", period_label(F.col("day"), F.col("mode")))
    )


def period_totals(labelled: DataFrame) -> DataFrame:
    """Summed quantity per (product, mode, ds), for periods that have shipments."""
    return labelled.groupBy("product", "mode", "ds").agg(F.sum("qty").alias("y"))


def fixed_mode_totals(shipment_rows: DataFrame, mode: str) -> DataFrame:
    """Weekly or monthly totals for every product, regardless of the lists."""
    valid = valid_shipments(shipment_rows)
    ds = period_label(F.col("day"), F.lit(mode))
    return valid.groupBy("product", ds.alias("ds")).agg(F.sum("qty").alias("y"))


def fill_gaps(totals: DataFrame, value_cols: tuple[str, ...] = ("y",)) -> DataFrame:
    """Insert zero periods between each product's consecutive periods.

    Each row looks at the next label of its product and emits itself plus
    the missing labels before it, so the whole fill is one window pass and
    an explode; no calendar table is joined.
    """
    idx = period_index(F.col("ds"), F.col("mode"))
    gap = F.coalesce(F.lead(idx).over(in_order()) - idx, F.lit(1))
    step = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_gap") - 1)).alias("_k")
    others = [c for c in totals.columns if c not in ("product", "mode", "ds") + value_cols]
    filled = totals.withColumn("_gap", gap).select("product", "mode", "ds", *value_cols, *others, step)
    first = F.col("_k") == 0
    return filled.select(
        "product", "mode",
        next_label(F.col("ds"), F.col("mode"), F.col("_k")).alias("ds"),
        *[F.when(first, F.col(c)).otherwise(F.lit(0.0)).cast("double").alias(c) for c in value_cols],
        *others,
    )


def demand_series(shipment_rows: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Gap-free series of every product in its mode, first to last shipment period."""
    return fill_gaps(period_totals(demand_with_mode(shipment_rows, key_lists)))


def with_caps(series: DataFrame) -> DataFrame:
    """Adds per-series ``q25``, ``q75``, ``cap`` and the capped value ``y_capped``.

    Quartiles interpolate linearly over all values, zero-filled periods
    included.  The window is partitioned by product, the partitioning the
    series already has, so no extra shuffle is needed.
    """
    q = F.percentile("y", F.array(F.lit(0.25), F.lit(0.75))).over(by_product())
    out = series.withColumn("_q", q).withColumns({
        "q25": F.col("_q")[0], "q75": F.col("_q")[1]}).drop("_q")
    cap = F.greatest(
        F.col("q75") + F.lit(IQR_MULTIPLIER) * F.greatest(F.col("q75") - F.col("q25"), F.lit(MIN_IQR)),
        F.lit(0.0))
    return out.withColumn("cap", cap).withColumn("y_capped", F.least("y", "cap"))


def outlier_caps(series: DataFrame) -> DataFrame:
    """One row per series: length, quartiles, cap and how many values exceed it."""
    capped = with_caps(series)
    return capped.groupBy("product").agg(
        F.any_value("mode").alias("mode"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.any_value("q25").alias("q25"),
        F.any_value("q75").alias("q75"),
        F.any_value("cap").alias("cap"),
        F.count_if(F.col("y") > F.col("cap")).cast("int").alias("n_capped"),
    )


def capped_series(series: DataFrame) -> DataFrame:
    """The series with ``y`` replaced by its capped value."""
    return with_caps(series).select("product", "mode", "ds", F.col("y_capped").alias("y"))


def log_transform_flags(capped: DataFrame) -> DataFrame:
    """Whether to model log1p(y): n >= 12, no negatives, max >= 10, sample skewness > 1.

    Spark's ``skewness`` is the population form g; the bias-corrected sample
    skewness is g * sqrt(n(n-1)) / (n-2).  It is null for n < 3 or a
    constant series, which gives false.
    """
    stats = capped.groupBy("product").agg(
        F.any_value("mode").alias("mode"),
        F.count(F.lit(1)).alias("n"),
        F.skewness("y").alias("g"),
        F.min("y").alias("lo"),
        F.max("y").alias("hi"),
    )
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("hi") > F.col("lo")),
                  F.col("g") * F.sqrt(n * (n - 1)) / (n - 2))
    flag = (F.col("n") >= 12) & (F.col("lo") >= 0) & (F.col("hi") >= 10) & (F.col("skewness") > 1)
    return (
        stats.withColumn("skewness", skew)
        .select("product", "mode", F.col("n").cast("int").alias("n"), "skewness",
                F.coalesce(flag, F.lit(False)).alias("use_log1p"))
    )


def history_tail(series: DataFrame) -> DataFrame:
    """The last 53 weeks or 13 months of each series (shorter series whole)."""
    keep = F.when(F.col("mode") == "weekly", F.lit(TAIL_WEEKS)).otherwise(F.lit(TAIL_MONTHS))
    rn = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("ds")))
    return series.withColumn("_rn", rn).where(F.col("_rn") <= keep).drop("_rn")


def approx_outlier_caps(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Caps from approximate quartiles (rank error about n / accuracy).

    For series too long to sort: the quantile sketch merges map-side and
    needs no per-series sort.
    """
    q = F.percentile_approx("y", F.array(F.lit(0.25), F.lit(0.75)), accuracy)
    out = series.groupBy("product").agg(F.any_value("mode").alias("mode"), q.alias("_q"))
    q25, q75 = F.col("_q")[0].cast("double"), F.col("_q")[1].cast("double")
    cap = F.greatest(q75 + F.lit(IQR_MULTIPLIER) * F.greatest(q75 - q25, F.lit(MIN_IQR)), F.lit(0.0))
    return out.select("product", "mode", q25.alias("approx_q25"), q75.alias("approx_q75"), cap.alias("cap"))


def late_row_restatements(shipment_rows: DataFrame) -> DataFrame:
    """Product-months whose total changed after the month closed, through late rows.

    A row is late when it was loaded on or after the first day of the
    following month.  One pass of partial aggregates.
    """
    valid = shipment_rows.where(
        F.col("shipped_at").isNotNull() & ~is_blank("barcode") & positive("quantity"))
    ds = F.last_day(F.to_date("shipped_at"))
    close = F.date_add(ds, 1).cast("timestamp_ntz")
    late = F.col("loaded_at") >= F.col("_close")
    return (
        valid.select(F.col("barcode").alias("product"), ds.alias("ds"), close.alias("_close"),
                     "loaded_at", F.col("quantity").alias("qty"))
        .groupBy("product", "ds")
        .agg(
            F.coalesce(F.sum(F.when(~late, F.col("qty"))), F.lit(0.0)).alias("y_at_close"),
            F.sum("qty").alias("y_final"),
            F.count_if(late).alias("n_late"),
        )
        .where(F.col("n_late") > 0)
    )
