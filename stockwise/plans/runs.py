"""Folders of scheduled runs that continue from one another.

A run writes everything under a folder of its own and its notice state last, so
a run counts once its state is complete.  What a stopped run left behind is
never read, and the run is simply done again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwise.sources.stock import counts_by_run


def stamp(as_of: str) -> str:
    """A run's time as a folder name; names sort by time."""
    return as_of.replace(" ", "T").replace(":", "")


def new_run(root: str, name: str, attempt: int = 0) -> str:
    """A fresh folder for the named run; of finished attempts, the one with the highest number counts."""
    return f"{root.rstrip('/')}/{name}/{attempt:012d}-{uuid.uuid4().hex}"


def finished_runs(spark: SparkSession, root: str, result: str = "state") -> dict[str, str]:
    """The folder of every run whose ``result`` is complete, by the run's name, in order of names."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/*/{result}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(str(status.getPath().getParent().getParent()) for status in found)
    return {folder.split("/")[-2]: folder for folder in folders}


def run_before(finished: dict[str, str], as_of: str) -> str | None:
    """The folder of the last finished run earlier than ``as_of``."""
    return next((folder for name, folder in reversed(finished.items()) if name < stamp(as_of)), None)


def write_run_counts(stock_counts: DataFrame, runs: Sequence[str], path: str) -> DataFrame:
    """Write the counts that each run takes its stock from, in a folder per ``run_at``, so that a run reads only its own."""
    counts = counts_by_run(stock_counts, runs)
    # Each run's rows together, in as many files as their size asks for.
    counts.repartitionByRange("run_at", "barcode").write.partitionBy("run_at").parquet(path)
    # Without any count there is no file to take the columns from.
    return counts.sparkSession.read.schema(counts.schema).parquet(path)
