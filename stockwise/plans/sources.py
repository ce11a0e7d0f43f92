"""Source jobs: typed and legacy shipment loads, stock and bill of materials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise import AS_OF_DEFAULT
from stockwise.session import Tables, new_output_path, write_parquet
from stockwise.sources import shipments as ship
from stockwise.sources import stock
from stockwise.sources.intake import take_in


def load_db_shipments(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Dated shipments with quantity > 0, written as the filtered shipments table."""
    df = ship.load_db_shipments(Tables(spark, data_dir).shipment_rows)
    return write_parquet(df, output_path or new_output_path(spark, "shipments_db"))


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment row after the model layer's cleaning."""
    return ship.clean_shipments(Tables(spark, data_dir).shipment_rows)


def resolve_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the legacy export's headers map to shipment roles."""
    export = Tables(spark, data_dir).shipment_export
    return ship.column_roles_frame(spark, export.columns)


def load_shipment_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed shipment rows parsed from the legacy text export, written as a table."""
    df = ship.load_shipment_export(Tables(spark, data_dir).shipment_export)
    return write_parquet(df, output_path or new_output_path(spark, "shipments_export"))


def current_stock(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Latest stock count per product as of a time."""
    return stock.current_stock(Tables(spark, data_dir).stock_counts, as_of)


def source_intake(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Take in shipments, inventory and parts together: rows, rejected rows and repaired amounts per source and product."""
    tables = Tables(spark, data_dir)
    return take_in(tables.shipment_export, tables.stock_counts, tables.bom_parts, output_path or new_output_path(spark, "intake"))


def load_bom_parts(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The flat bill of materials with cleaned part stock, written as a table."""
    df = stock.load_bom_parts(Tables(spark, data_dir).bom_parts)
    return write_parquet(df, output_path or new_output_path(spark, "bom_parts"))
