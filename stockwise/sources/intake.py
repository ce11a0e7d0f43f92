"""Taking in shipments, inventory and parts together, with a report of what was wrong in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.numeric import is_number, non_negative_or_zero
from stockwise.session import write_parquet
from stockwise.sources.csv_files import require_columns
from stockwise.sources.shipments import typed_export


def repaired(amount: Column) -> Column:
    """Whether cleaning turns an amount into 0: it is missing, NaN or negative."""
    return ~(is_number(amount) & (amount >= 0))


def take_in(export: DataFrame, stock_counts: DataFrame, bom_parts: DataFrame, path: str) -> DataFrame:
    """Clean the three sources, write them, and report the damage per source and product.

    Written under ``path``: ``shipments``, ``inventory`` and ``parts``, cleaned and with a flag on each row whose
    amount was repaired, and ``rejected``, the shipment rows without a readable date, as they came.  Nothing is
    written if a source lacks a required column.
    """
    shipments = typed_export(export)
    require_columns(stock_counts, ("barcode", "on_hand"), "inventory")
    require_columns(bom_parts, ("barcode", "part_name", "stock"), "parts")
    sources = {
        "shipments": (export.where(shipments["shipped_at"].isNotNull()), shipments, "quantity"),
        "inventory": (stock_counts, {c: F.col(c) for c in ("barcode", "on_hand")}, "on_hand"),
        "parts": (bom_parts, {c: F.col(c) for c in ("barcode", "part_name", "stock")}, "stock"),
    }
    kept, none = [], F.lit(0).cast("long")
    for source, (table, columns, amount) in sources.items():
        cleaned = columns | {amount: non_negative_or_zero(columns[amount]), "repaired": repaired(columns[amount])}
        written = write_parquet(table.select(*(column.alias(name) for name, column in cleaned.items())), f"{path}/{source}")
        kept.append(written.groupBy("barcode").agg(
            F.count("*").alias("n_rows"), none.alias("n_rejected"), F.count_if("repaired").alias("n_repaired"), F.sum(amount).alias("total"))
            .withColumn("source", F.lit(source)))
    rejected = write_parquet(export.where(shipments["shipped_at"].isNull()), f"{path}/rejected")
    dropped = rejected.groupBy(typed_export(rejected)["barcode"].alias("barcode")).agg(
        F.count("*").alias("n_rows"), F.count("*").alias("n_rejected"), none.alias("n_repaired"), F.lit(0.0).alias("total"))
    return (reduce(DataFrame.unionByName, [*kept, dropped.withColumn("source", F.lit("shipments"))])
            .groupBy("source", "barcode").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_rejected", "n_repaired", "total"))))
