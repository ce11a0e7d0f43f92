"""Scheduled planning: train what is due, forecast, judge parts and send notices, run after run.

Each run reads the models and the notice state that the run before it wrote,
and sees the shipment log as it stood at its own time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.alerts import OUTBOX_SCHEMA, STATE_SCHEMA
from stockwise.operators.catalog import first_loaded
from stockwise.operators.series import demand_with_mode, fill_gaps
from stockwise.plans.alerting import run_alerts
from stockwise.plans.common import Context
from stockwise.plans.forecasting import route_bom
from stockwise.plans.runs import finished_runs, new_run, run_before, stamp, write_run_counts
from stockwise.plans.training import due_products, train_products
from stockwise.session import new_output_path, write_parquet
from stockwise.sources.model_store import MODEL_SCHEMA, current_models

# Midnight on the first and the sixteenth of each month of a quarter, and of the day after it.
QUARTER = tuple(f"{day} 00:00:00" for day in (
    "2025-10-01", "2025-10-16", "2025-11-01", "2025-11-16", "2025-12-01", "2025-12-16", "2026-01-01"))


class History(NamedTuple):
    """What a series of runs needs to know of shipments and stock, with the times from which it is known.

    ``context`` and ``parts`` hold what is the same for all runs.
    """

    context: Context
    parts: DataFrame
    totals: DataFrame
    products: DataFrame
    counts: DataFrame

    def seen_at(self, as_of: str, models: DataFrame) -> Context:
        """The tables as the run at ``as_of`` sees them, with the models that the run before it left."""
        now = F.lit(as_of).cast("timestamp_ntz")
        totals = self.totals.where(F.col("seen_at") <= now).groupBy("product", "mode", "ds").agg(F.sum("y").alias("y"))
        ctx = self.context.replaced(
            as_of, shipment_rows=self.context.t.shipment_rows.where(F.col("loaded_at") < now), saved_models=models,
            stock_counts=self.counts.where(F.col("run_at") == now))
        ctx.given(catalog=self.products.where(F.col("loaded_at") < now).select("product"), series=fill_gaps(totals))
        return ctx.given(assigned=ctx.assigned)


def read_history(spark: SparkSession, data_dir: str, runs: Sequence[str], path: str) -> History:
    """Read the input once for all ``runs``: demand per product, period and the run that sees it first, and each run's stock."""
    ctx = Context(spark, data_dir)
    ctx.given(lists=ctx.lists)
    times = [F.lit(as_of).cast("timestamp_ntz") for as_of in sorted(runs)]
    seen_at = F.coalesce(*(F.when(F.col("loaded_at") < time, time) for time in times)).alias("seen_at")
    rows = ctx.t.shipment_rows.where(F.col("loaded_at") < times[-1])
    totals = demand_with_mode(rows, ctx.lists, (seen_at,)).groupBy("product", "mode", "ds", "seen_at").agg(F.sum("qty").alias("y"))
    return History(
        ctx, write_parquet(route_bom(spark, data_dir), f"{path}/parts"), write_parquet(totals, f"{path}/totals"),
        write_parquet(first_loaded(rows), f"{path}/products"), write_run_counts(ctx.t.stock_counts, runs, f"{path}/counts"))


def planning_run(spark: SparkSession, data_dir: str, as_of: str, root: str, history: History | None = None) -> str:
    """One planning run, continuing from the last finished run before ``as_of``; returns its folder.

    The folder holds the run's training (fits, status, summary, models), outbox and new notice state.  A
    finished run is not done again.  Without a ``history`` that covers ``as_of``, the run reads the input itself.
    """
    finished = finished_runs(spark, root)
    if stamp(as_of) in finished:
        return finished[stamp(as_of)]
    before, folder = run_before(finished, as_of), new_run(root, stamp(as_of))
    models = spark.read.parquet(f"{before}/training/models") if before else spark.createDataFrame([], MODEL_SCHEMA)
    state = spark.read.parquet(f"{before}/state") if before else spark.createDataFrame([], STATE_SCHEMA)
    history = history or read_history(spark, data_dir, [as_of], f"{folder}/history")
    ctx = history.seen_at(as_of, models)
    models = train_products(ctx, write_parquet(due_products(ctx), f"{folder}/due"), f"{folder}/training")
    run_alerts(ctx.replaced(saved_models=models), state, folder, parts=history.parts)
    return folder


def run_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The notices of a finished run, each with the training time of the model behind it."""
    trained = current_models(spark.read.parquet(f"{folder}/training/models")).select(
        F.col("barcode").alias("product"), "mode", "trained_at")
    return (spark.read.schema(OUTBOX_SCHEMA).parquet(f"{folder}/outbox").join(trained, ["product", "mode"], "left")
            .select("run_at", "product", "part_name", "supply", "level", "notice", "trained_at"))


def planning_replay(spark: SparkSession, data_dir: str, runs: Sequence[str] = QUARTER, root: str | None = None) -> DataFrame:
    """Planning over a quarter, run by run: every notice sent.

    With the ``root`` of an earlier call, runs already finished are kept and the others continue from them.
    """
    root = root or new_output_path(spark, "planning")
    finished = finished_runs(spark, root)
    due = [as_of for as_of in runs if stamp(as_of) not in finished]
    history = read_history(spark, data_dir, due, new_output_path(spark, "planning-history")) if due else None
    folders = [planning_run(spark, data_dir, as_of, root, history) for as_of in sorted(runs)]
    return reduce(DataFrame.unionByName, (run_notices(spark, folder) for folder in folders))
