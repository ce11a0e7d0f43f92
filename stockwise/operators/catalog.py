"""Product catalogue, key-list membership and product selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.numeric import positive
from stockwise.functions.text import is_blank
from stockwise.sources.key_lists import EXCLUDED, WEEKLY, list_keys


def product_catalog(shipment_rows: DataFrame) -> DataFrame:
    """Distinct non-blank barcodes of rows with quantity > 0, dated or not.

    Keys are exact strings, so case, padding and leading zeros are kept.
    """
    return (
        shipment_rows.where(positive("quantity") & ~is_blank("barcode"))
        .select(F.col("barcode").alias("product"))
        .distinct()
    )


def first_loaded(shipment_rows: DataFrame) -> DataFrame:
    """The products of the catalogue, each with the time its first row was loaded."""
    return (shipment_rows.where(positive("quantity") & ~is_blank("barcode"))
            .groupBy(F.col("barcode").alias("product")).agg(F.min("loaded_at").alias("loaded_at")))


def active_products(catalog: DataFrame, key_lists: DataFrame) -> DataFrame:
    """The catalogue minus the excluded list (exact string match)."""
    return catalog.join(list_keys(key_lists, EXCLUDED), "product", "left_anti")


def with_mode(products: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Adds ``mode``: 'weekly' for keys on the weekly list, else 'monthly'."""
    weekly = list_keys(key_lists, WEEKLY).withColumn("_weekly", F.lit(True))
    return (
        products.join(weekly, "product", "left")
        .withColumn("mode", F.when(F.col("_weekly"), F.lit("weekly")).otherwise(F.lit("monthly")))
        .drop("_weekly")
    )


def assign_mode(active: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Every active product with its forecasting grain."""
    return with_mode(active, key_lists).select("product", "mode")


def search_products(active: DataFrame, term: str = "") -> DataFrame:
    """Active products whose key contains ``term`` as a literal, case-insensitive substring."""
    term = (term or "").strip()
    if not term:
        return active.select("product")
    return active.where(F.lower("product").contains(F.lower(F.lit(term)))).select("product")


def managed_catalog(catalog: DataFrame, key_lists: DataFrame) -> DataFrame:
    """Catalogue products and excluded keys together, with excluded flag and mode."""
    excluded = list_keys(key_lists, EXCLUDED)
    keys = catalog.select("product").unionByName(excluded).distinct()
    flagged = keys.join(excluded.withColumn("excluded", F.lit(True)), "product", "left")
    return (
        with_mode(flagged, key_lists)
        .select("product", F.coalesce("excluded", F.lit(False)).alias("excluded"), "mode")
    )


def top_products(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest shipped quantity, ranked 1..n.

    ``n`` is clamped to at least 1; asking for more than exist returns all.
    Ties break by product (binary string order).  Totals are reduced
    map-side; ordering plus limit is a top-k, not a full sort.
    """
    n = max(1, int(n))
    totals = valid.groupBy("product").agg(F.sum("qty").alias("total_quantity"))
    top = totals.orderBy(F.desc("total_quantity"), F.asc("product")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("product")))
    return top.withColumn("rank", rank.cast("int"))  # at most n rows


def sample_products(valid: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """A repeatable random sample of ``n`` distinct products, without replacement.

    Each product gets a pseudo-random key from a hash of (seed, product),
    independent of partitioning and row order; the ``n`` smallest keys are
    taken.  Every product is equally likely to be chosen.
    """
    n = max(1, int(n))
    products = valid.select("product").distinct()
    key = F.xxhash64(F.lit(int(seed)), F.col("product"))
    return products.orderBy(key, F.col("product")).limit(n)


def shipped_inventory(stock: DataFrame, shipment_rows: DataFrame) -> DataFrame:
    """Stock rows of products that have at least one shipment with quantity > 0."""
    shipped = shipment_rows.where(positive("quantity")).select("barcode").distinct()
    return stock.join(shipped, "barcode", "left_semi").select("barcode", "on_hand")


def dataset_status(shipment_rows: DataFrame, stock: DataFrame) -> DataFrame:
    """Row counts of the loaded shipment and inventory data."""
    shipments = shipment_rows.where(positive("quantity"))
    n_ship = shipments.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("shipments").alias("dataset"), "row_count")
    n_inv = shipped_inventory(stock, shipment_rows).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("inventory").alias("dataset"), "row_count")
    return n_ship.unionByName(n_inv)


def model_coverage(assigned: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Whether each active product has any saved model in its assigned mode."""
    have = (saved_models.select(F.col("barcode").alias("product"), "mode").distinct()
            .withColumn("has_model", F.lit(True)))
    return (
        assigned.join(have, ["product", "mode"], "left")
        .select("product", "mode", F.coalesce("has_model", F.lit(False)).alias("has_model"))
    )
