"""Database sources read over JDBC in parallel.

The shipment log is read with a partitioned scan on a numeric column, so
each task fetches one range; the business filter (dated rows with quantity
> 0) and the column projection are applied on top and pushed into the
database query by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.sources.shipments import load_db_shipments
from stockwise.sources.stock import current_stock


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """A table read over JDBC, range-partitioned when a numeric partition column is given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_db_shipments(spark: SparkSession, url: str, table: str = "shipment_rows",
                      properties: dict | None = None, id_column: str = "line_id",
                      lower: int = 0, upper: int = 1, num_partitions: int = 1) -> DataFrame:
    """Shipments from a database table with the typed log's columns, as ``load_db_shipments`` returns them."""
    raw = read_jdbc_table(spark, url, table, properties, id_column, lower, upper, num_partitions)
    return load_db_shipments(raw)


def read_db_stock(spark: SparkSession, url: str, as_of: str, table: str = "stock_counts",
                  properties: dict | None = None) -> DataFrame:
    """Current stock per product from a database table of stock counts."""
    return current_stock(read_jdbc_table(spark, url, table, properties), as_of)
