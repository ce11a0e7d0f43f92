"""Bills of materials: parts of each product from its assembly or the item-stock system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.sources.key_lists import ROUTED, list_keys


def resolve_bom(assemblies: DataFrame, components: DataFrame) -> DataFrame:
    """Components of each product's first (smallest id) assembly, stock as stored."""
    first = assemblies.groupBy("barcode").agg(F.min("assembly_id").alias("assembly_id"))
    return first.join(components, "assembly_id").select(
        "barcode", "assembly_id", "component_row_id", "part_name", "part_stock")


def route_bom(assemblies: DataFrame, components: DataFrame, item_links: DataFrame,
              item_stock: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Parts from the right source: routed products from item stock, others from assemblies.

    A routed product takes only its linked items that exist in item stock
    (no fallback to assemblies).
    """
    routed = list_keys(key_lists, ROUTED).withColumnRenamed("product", "barcode")
    items = (
        item_links.join(routed, "barcode", "left_semi")
        .select("barcode", "item_id").distinct()
        .join(item_stock, "item_id")
        .select("barcode", F.col("item_id").alias("part_name"),
                F.col("stock_quantity").alias("part_stock"), F.lit("item").alias("source"))
    )
    assembled = (
        resolve_bom(assemblies, components).join(routed, "barcode", "left_anti")
        .select("barcode", "part_name", "part_stock", F.lit("assembly").alias("source"))
    )
    return items.unionByName(assembled)


def products_without_bom(active: DataFrame, bom: DataFrame) -> DataFrame:
    """Active products with no parts."""
    return active.join(bom.select(F.col("barcode").alias("product")), "product", "left_anti")
