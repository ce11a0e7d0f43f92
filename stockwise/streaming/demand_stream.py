"""Keep the monthly demand table current while shipment rows arrive.

Rows of any age are accepted: a late row adds to its own month, however
old, so no watermark is used and nothing is dropped.  Each micro-batch is
reduced to (product, month) totals in a folder of its own, and the table is
their sum, so no batch rewrites what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.numeric import positive
from stockwise.functions.text import is_blank
from stockwise.plans.runs import finished_runs, new_run
from stockwise.session import new_output_path

DEMAND_SCHEMA = "product string, ds date, y double, updated_at timestamp_ntz"


def batch_totals(rows: DataFrame) -> DataFrame:
    """Valid rows of a batch reduced to monthly totals and their latest load time."""
    valid = rows.where(F.col("shipped_at").isNotNull() & ~is_blank("barcode") & positive("quantity"))
    return valid.groupBy(F.col("barcode").alias("product"), F.last_day(F.to_date("shipped_at")).alias("ds")).agg(
        F.sum("quantity").alias("y"), F.max("loaded_at").alias("updated_at"))


def demand_table(spark: SparkSession, root: str) -> DataFrame:
    """The monthly demand of all batches so far: one finished result of each, summed up."""
    folders = finished_runs(spark, f"{root}/batches", "totals").values()
    totals = spark.read.schema(DEMAND_SCHEMA).parquet(*(f"{folder}/totals" for folder in folders)) if folders else spark.createDataFrame(
        [], DEMAND_SCHEMA)
    return totals.groupBy("product", "ds").agg(F.sum("y").alias("y"), F.max("updated_at").alias("updated_at"))


def start_demand_stream(spark: SparkSession, source_dir: str, root: str, trigger: dict | None = None,
                        file_glob: str = "shipment_rows*.parquet", max_files_per_trigger: int | None = None):
    """Start the stream over the shipment files, or folders of files, of ``source_dir`` matching ``file_glob``.

    ``trigger`` defaults to processing what is available, then stopping.
    """
    source = f"{source_dir.rstrip('/')}/{file_glob}"
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        # A batch done again after a stop gives the same totals, of which one copy is read.
        batch_totals(batch).write.parquet(f"{new_run(f'{root}/batches', f'{batch_id:012d}')}/totals")

    return (reader.parquet(source).writeStream.foreachBatch(store)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def demand_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the demand stream over all arrived shipment rows and return the demand table."""
    root = root or new_output_path(spark, "demand_stream")
    query = start_demand_stream(spark, data_dir, root)
    query.awaitTermination()
    return demand_table(spark, root)
