"""Catalogue, key-list and selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise import AS_OF_DEFAULT
from stockwise.operators import catalog as ops
from stockwise.plans.common import Context
from stockwise.session import new_output_path
from stockwise.sources import key_lists as kl
from stockwise.sources import model_store


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shipped product keys, as offered for selection."""
    return Context(spark, data_dir).catalog


def read_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The excluded, weekly and routed lists as one (list_name, product) table."""
    return Context(spark, data_dir).lists


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products eligible for listing, training and alerting."""
    return Context(spark, data_dir).active


def assign_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active product with its forecasting grain."""
    return Context(spark, data_dir).assigned


def search_products(spark: SparkSession, data_dir: str, term: str = "") -> DataFrame:
    """Active products whose key contains ``term``, ignoring case."""
    return ops.search_products(Context(spark, data_dir).active, term)


def managed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and excluded products with excluded flag and mode."""
    ctx = Context(spark, data_dir)
    return ops.managed_catalog(ctx.catalog, ctx.lists)


def top_products(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest shipped quantity."""
    return ops.top_products(Context(spark, data_dir).valid, n)


def sample_products(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A seeded random sample of ``n`` products."""
    return ops.sample_products(Context(spark, data_dir).valid, n, seed)


def shipped_inventory(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Current stock rows of products that have shipped."""
    ctx = Context(spark, data_dir, as_of)
    return ops.shipped_inventory(ctx.stock, ctx.t.shipment_rows)


def dataset_status(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Row counts of the loaded shipment and inventory data."""
    ctx = Context(spark, data_dir, as_of)
    return ops.dataset_status(ctx.t.shipment_rows, ctx.stock)


def list_models(spark: SparkSession, data_dir: str, mode: str | None = None) -> DataFrame:
    """Products with a saved model, optionally in one mode."""
    return model_store.list_models(Context(spark, data_dir).t.saved_models, mode)


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each active product has a saved model in its mode."""
    ctx = Context(spark, data_dir)
    return ops.model_coverage(ctx.assigned, ctx.t.saved_models)


def update_key_list(spark: SparkSession, data_dir: str, list_name: str = kl.WEEKLY,
                    add: list[str] | None = None, remove: list[str] | None = None,
                    output_path: str | None = None) -> DataFrame:
    """Add or remove keys of a saved list and write it back as one sorted JSON array."""
    if list_name not in (kl.EXCLUDED, kl.WEEKLY):
        raise ValueError(f"unknown list {list_name!r}")
    ctx = Context(spark, data_dir)
    new_list = kl.update_key_list(spark, ctx.lists, list_name, add, remove)
    path = output_path or new_output_path(spark, f"key_lists/{list_name}")
    kl.write_key_list(new_list, path)
    return new_list


def models_due(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Current models trained 30 days or more before ``as_of``."""
    return model_store.models_due(Context(spark, data_dir).current_models, as_of)


def current_models(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The model store as it stands, one current model per (barcode, mode), written as a table."""
    ctx = Context(spark, data_dir)
    cur = model_store.current_models(ctx.t.saved_models)
    path = output_path or new_output_path(spark, "current_models")
    cur.write.parquet(path)
    return spark.read.parquet(path)


def model_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current models with missing feature lists and log flags filled."""
    m = Context(spark, data_dir).current_models
    return m.select("barcode", "mode", "feature_cols", "use_log1p", "defaulted")
