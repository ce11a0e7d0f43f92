"""Demand with every shipment line counted once, at its latest correction.

A line may reach the log several times: sent again as it was, or corrected.
Its final version is found by an aggregate per line, which combines before the
shuffle, so a line sent very often is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.numeric import positive
from stockwise.functions.text import is_blank


def final_versions(shipment_rows: DataFrame) -> DataFrame:
    """The final version of every line: loaded last; on ties the greatest quantity, shipping time and barcode, nulls lowest."""
    quantity = F.when(~F.isnan("quantity"), F.col("quantity")).alias("quantity")
    last = F.max(F.struct("loaded_at", quantity, "shipped_at", "barcode")).alias("v")
    return shipment_rows.groupBy("line_id").agg(last).select("line_id", "v.*")


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Sum and number of the valid rows per product and month."""
    valid = rows.where(F.col("shipped_at").isNotNull() & ~is_blank("barcode") & positive("quantity"))
    return valid.groupBy(F.col("barcode").alias("product"), F.last_day(F.to_date("shipped_at")).alias("ds")).agg(
        F.sum("quantity").alias("y"), F.count("*").alias("n"))


def corrected_demand(shipment_rows: DataFrame) -> DataFrame:
    """Monthly demand as reported and as corrected, with the number of rows that no longer count.

    A line whose final version is invalid, or names another product or month, no longer counts where its
    older versions stand.  Repeating a row exactly changes only what was reported.
    """
    final = monthly_totals(final_versions(shipment_rows)).select("product", "ds", F.col("y").alias("y_final"), F.col("n").alias("n_final"))
    return monthly_totals(shipment_rows).join(final, ["product", "ds"], "left").select(
        "product", "ds", F.col("y").alias("y_reported"), F.coalesce("y_final", F.lit(0.0)).alias("y_corrected"),
        (F.col("n") - F.coalesce("n_final", F.lit(0))).alias("n_superseded"))
