"""Continuous shortage alerting over arriving stock counts.

Each distinct count day is one stock snapshot: the notification run of the next
midnight, with stock from the counts up to then, continuing from the state
that the day before it left.  Every day's state is kept.  Counts may come in any
order and in any files: a batch that brings counts of an earlier day runs that
day and all later ones again, so the state depends on the counts alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import alerts
from stockwise.plans.alerting import run_alerts
from stockwise.plans.common import Context, consumption
from stockwise.plans.forecasting import route_bom
from stockwise.plans.runs import finished_runs, new_run, run_before, stamp, write_run_counts
from stockwise.session import new_output_path, write_parquet


def apply_counts(spark: SparkSession, data_dir: str, root: str, counts: DataFrame, batch_id: int) -> None:
    """Store a batch of counts and run every count day from its earliest on.

    Applying a batch again, after a stop, gives the same states: its counts are equal rows, which change
    no product's latest count.
    """
    new = write_parquet(counts.where("counted_at IS NOT NULL"), f"{root}/counts/{uuid.uuid4().hex}")
    first = new.agg(F.min(F.to_date("counted_at"))).first()[0]
    if first is None:
        return
    seen = spark.read.parquet(f"{root}/counts/*")
    # One row per count day: a few hundred in years of weekly counts.
    days = [row[0] for row in seen.select(F.to_date("counted_at").alias("day")).where(F.col("day") >= first).distinct().orderBy("day").collect()]
    context = Context(spark, data_dir)
    context.given(lists=context.lists)
    context.given(assigned=context.assigned)
    # Models, demand and parts as they stand when the counts arrive, for all days of the batch.
    expected = write_parquet(consumption(context), f"{root}/consumption/{uuid.uuid4().hex}")
    parts = write_parquet(route_bom(spark, data_dir), f"{root}/parts/{uuid.uuid4().hex}")
    runs = [f"{day + dt.timedelta(days=1)} 00:00:00" for day in days]
    counted = write_run_counts(seen, runs, f"{root}/run_counts/{uuid.uuid4().hex}")
    before = run_before(finished_runs(spark, f"{root}/runs"), runs[0])
    state = spark.read.parquet(f"{before}/state") if before else alerts.state_from_table(context.t.alert_state)
    for as_of in runs:
        run = context.replaced(as_of, stock_counts=counted.where(F.col("run_at") == F.lit(as_of).cast("timestamp_ntz")))
        state = run_alerts(run, state, new_run(f"{root}/runs", stamp(as_of), batch_id), expected, parts)


def start_alert_stream(spark: SparkSession, data_dir: str, root: str, trigger: dict | None = None,
                       file_glob: str = "stock_counts*.parquet", max_files_per_trigger: int | None = None):
    """Start the stream over the stock-count files, or folders of files, of ``data_dir`` matching ``file_glob``.

    ``trigger`` defaults to processing what is available, then stopping; use
    ``interval_trigger()`` for a run every six hours.
    """
    source = f"{data_dir.rstrip('/')}/{file_glob}"
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_counts(spark, data_dir, root, batch, batch_id)

    return (reader.parquet(source).writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def alert_state(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The notice state after the newest count day; the stored state before the first."""
    finished = list(finished_runs(spark, f"{root}/runs").values())
    return spark.read.parquet(f"{finished[-1]}/state") if finished else alerts.state_from_table(Context(spark, data_dir).t.alert_state)


def parts_alert_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the alert stream over all arrived counts and return the final state."""
    root = root or new_output_path(spark, "alert_stream")
    start_alert_stream(spark, data_dir, root).awaitTermination()
    return alert_state(spark, data_dir, root)


def interval_trigger(minutes: int = 360) -> dict:
    """A processing-time trigger every ``minutes`` minutes (default six hours)."""
    return {"processingTime": f"{minutes} minutes"}
