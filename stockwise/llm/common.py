"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.session import bound_batches, read_table, ship_package

# A word: a run of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def prepare_session(spark: SparkSession) -> None:
    """Make this package importable on the executors, and bound the memory of text batches if no bound is set."""
    ship_package(spark)
    bound_batches(spark)


def corpus_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the corpus; also prepares the session."""
    prepare_session(spark)
    return read_table(spark, data_dir, name)


def document_key() -> Column:
    """The doc_id; for a row without one, a 64-bit hash of its text stands in."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds; -1 without a key."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)), F.lit(-1)).cast("int")


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of the key, so that reruns choose the same.

    Only for fitting a model on labelled rows; results always cover every row.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    buckets = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)) < F.lit(int(buckets * max_rows / total)))
