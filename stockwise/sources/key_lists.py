"""Saved product key lists (excluded, weekly, routed) stored as JSON fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.text import utrim

EXCLUDED, WEEKLY, ROUTED = "excluded", "weekly", "routed"


def read_key_lists(list_files: DataFrame) -> DataFrame:
    """All lists as distinct (list_name, product) rows.

    A fragment contributes only when its payload is a JSON array; anything
    else (null, malformed, an object) contributes nothing.  Elements are
    taken as text (numbers as their JSON text), trimmed of Unicode white
    space and dropped when empty.
    """
    # One array element means that nothing follows the payload's own value.
    document = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    valid = F.try_parse_json(document).isNotNull() & (F.json_array_length(document) == 1)
    items = list_files.where(valid).select(
        "list_name", F.explode(F.from_json("payload", "array<string>")).alias("raw"))
    return (
        items.select("list_name", utrim("raw").alias("product"))
        .where(F.col("product").isNotNull() & (F.col("product") != ""))
        .distinct()
    )


def list_keys(key_lists: DataFrame, name: str) -> DataFrame:
    """The distinct keys of one list, as a ``product`` column."""
    return key_lists.where(F.col("list_name") == name).select("product")


def update_key_list(spark: SparkSession, key_lists: DataFrame, name: str,
                    add: list[str] | None = None, remove: list[str] | None = None) -> DataFrame:
    """(current ∪ add) minus remove, with given keys trimmed and blanks ignored.

    A key in both ``add`` and ``remove`` ends removed; applying the same
    update twice gives the same list.
    """
    def clean(keys):
        return sorted({k.strip() for k in (keys or []) if k is not None and k.strip()})

    add_df = spark.createDataFrame([(k,) for k in clean(add)], "product string")
    remove_df = spark.createDataFrame([(k,) for k in clean(remove)], "product string")
    current = list_keys(key_lists, name)
    return current.unionByName(add_df).distinct().join(remove_df, "product", "left_anti")


def write_key_list(keys: DataFrame, path: str) -> str:
    """Write a list as one JSON array of distinct keys in ascending order.

    The document is a single value by design, so it is assembled in one
    task; its size is bounded by the number of product keys, not by the
    shipment data.
    """
    doc = keys.agg(F.to_json(F.array_sort(F.collect_set("product"))).alias("value"))
    doc.coalesce(1).write.mode("errorifexists").text(path)
    return path
