"""CSV file sources: shipments, inventory and parts as the file-based service reads them.

Files are read with a header and every column as text, so keys such as
``007`` stay exact strings; values are then parsed with ``try_cast`` so bad
cells never fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.numeric import is_number, number_from_text
from stockwise.functions.text import known_customer, utrim
from stockwise.sources.shipments import parse_export_timestamp

SHIPMENT_REQUIRED = ("shipment_date", "barcode", "quantity")
INVENTORY_REQUIRED = ("barcode", "inventory")
PARTS_REQUIRED = ("barcode", "part_name", "stock")

# Roles of inventory and parts tables: keywords in priority order, then a fallback position.
INVENTORY_ROLES = (
    ("barcode", ("barcode", "バーコード", "code"), 0),
    ("stock", ("stock", "inventory", "在庫"), 1),
)
# Part columns are resolved on the columns left after the product column.
PARTS_ROLES = (
    ("part_name", ("part", "name", "部品"), 0),
    ("stock", ("stock", "inventory", "在庫"), 1),
)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    """Stop and name the required columns that a table lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def _number_or_zero(col: F.Column) -> F.Column:
    """Text read as a number; unreadable, NaN or negative values become 0."""
    v = number_from_text(utrim(col))
    return F.when(is_number(v) & (v >= 0), v).otherwise(F.lit(0.0))


def read_shipments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Shipments: undated rows dropped, bad or negative quantities kept as 0, customer optional."""
    df = read_csv_text(spark, path)
    require_columns(df, SHIPMENT_REQUIRED, "shipments file")
    customer = known_customer(F.col("customer_id")) if "customer_id" in df.columns else F.lit(None).cast("string")
    return df.select(
        parse_export_timestamp(F.col("shipment_date")).alias("shipped_at"),
        F.col("barcode"),
        _number_or_zero(F.col("quantity")).alias("quantity"),
        customer.alias("customer_id"),
    ).where(F.col("shipped_at").isNotNull())


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Inventory: product and stock, bad or negative stock as 0."""
    df = read_csv_text(spark, path)
    require_columns(df, INVENTORY_REQUIRED, "inventory file")
    return df.select("barcode", _number_or_zero(F.col("inventory")).alias("on_hand"))


def read_parts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bill of materials for all products in one scan, bad or negative part stock as 0."""
    df = read_csv_text(spark, path)
    require_columns(df, PARTS_REQUIRED, "parts file")
    return df.select("barcode", "part_name", _number_or_zero(F.col("stock")).alias("stock"))


def resolve_inventory_roles(columns: list[str]):
    """Product and stock columns of an inventory table with arbitrary headers."""
    from stockwise.sources.shipments import resolve_column_roles
    return resolve_column_roles(columns, INVENTORY_ROLES)


def resolve_parts_roles(columns: list[str]):
    """Product, part-name and stock columns of a parts table with arbitrary headers.

    The product is resolved first; the part roles' positions then count
    over the remaining columns.
    """
    from stockwise.sources.shipments import resolve_column_roles
    product = resolve_column_roles(columns, INVENTORY_ROLES[:1])
    rest = [c for c in columns if c != product[0][1]]
    return product + resolve_column_roles(rest, PARTS_ROLES)
