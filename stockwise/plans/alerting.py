"""Shortage-notice jobs: state transition, outbox, acknowledgement and the full run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise import AS_OF_DEFAULT
from stockwise.operators import alerts, depletion
from stockwise.plans.common import Context, consumption
from stockwise.plans.forecasting import depletion_table
from stockwise.plans.runs import finished_runs, new_run, run_before, stamp
from stockwise.session import new_output_path, write_parquet

log = logging.getLogger(__name__)

FAILED_SCHEMA = "product string, part_name string"
OUTBOX_PREVIEW_ROWS = 50


def alert_levels_for_run(ctx: Context, cons: DataFrame | None = None, parts: DataFrame | None = None) -> DataFrame:
    """Alert levels of active products' parts, with the chosen rows' figures."""
    dep = depletion_table(ctx, cons, parts).join(ctx.active, "product", "left_semi")
    return depletion.alert_levels(dep)


def alert_transition(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The stored notice state advanced by one run, before delivery."""
    ctx = Context(spark, data_dir, as_of)
    state = alerts.state_from_table(ctx.t.alert_state)
    return alerts.alert_transition(state, alert_levels_for_run(ctx), as_of)


def alert_acknowledge(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                      failed: list[tuple[str, str]] | None = None) -> DataFrame:
    """The new state once notices are delivered, except those whose delivery failed."""
    failed_df = spark.createDataFrame(list(failed or []), FAILED_SCHEMA)
    return alerts.alert_acknowledge(alert_transition(spark, data_dir, as_of), failed_df, as_of)


def report_outbox(outbox: DataFrame) -> tuple[int, list]:
    """The notice count and a short preview of a written outbox."""
    n = outbox.count()
    preview = outbox.orderBy("product", "part_name").limit(OUTBOX_PREVIEW_ROWS).collect()
    log.info("outbox holds %d notices; first %d: %s", n, len(preview), preview)
    return n, preview


def alert_outbox(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                 output_path: str | None = None) -> DataFrame:
    """The digest lines of one run, written as that run's outbox partition."""
    ctx = Context(spark, data_dir, as_of)
    levels = alert_levels_for_run(ctx)
    state = alerts.state_from_table(ctx.t.alert_state)
    outbox = alerts.alert_outbox(alerts.alert_transition(state, levels, as_of), levels, as_of)
    path = output_path or new_output_path(spark, "alert_outbox")
    # A repeated run replaces its own partition and leaves the others alone.
    outbox.write.partitionBy("run_at").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    # A run without notices leaves no file to take the columns from.
    written = spark.read.schema(alerts.OUTBOX_SCHEMA).parquet(path).where(
        F.col("run_at") == F.lit(as_of).cast("timestamp_ntz")).select(outbox.columns)
    report_outbox(written)
    return written


def run_alerts(ctx: Context, state: DataFrame, run_dir: str, cons: DataFrame | None = None,
               parts: DataFrame | None = None) -> DataFrame:
    """One notification run from a given state; writes outbox, then the new state.

    Consumption is materialised once per run; the transition is written
    once and read by both the outbox and the acknowledgement, so every
    output of the run is consistent.  A written outbox counts as delivered.
    Consumption and parts that hold for several runs can be handed in.
    """
    spark = ctx.spark
    if cons is None:
        cons = write_parquet(consumption(ctx), f"{run_dir}/consumption")
    levels = write_parquet(alert_levels_for_run(ctx, cons, parts), f"{run_dir}/levels")
    transition = write_parquet(alerts.alert_transition(state, levels, ctx.as_of), f"{run_dir}/transition")
    outbox = alerts.alert_outbox(transition, levels, ctx.as_of)
    outbox.write.partitionBy("run_at").parquet(f"{run_dir}/outbox")
    delivered_failures = spark.createDataFrame([], FAILED_SCHEMA)
    new_state = alerts.alert_acknowledge(transition, delivered_failures, ctx.as_of)
    return write_parquet(new_state, f"{run_dir}/state")


def parts_alert_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT,
                    enabled: bool = True, force: bool = False, root: str | None = None) -> DataFrame:
    """One scheduled notification run over all products; returns the new state.

    With the ``root`` of earlier calls, the run continues from the state that the last run before
    ``as_of`` left, and a run already finished is returned as it is; without, it starts from the stored
    state.  When alerts are disabled and the run is not forced, nothing is written and the state is
    returned unchanged.
    """
    ctx = Context(spark, data_dir, as_of)
    finished = finished_runs(spark, root) if root else {}
    if stamp(as_of) in finished:
        return spark.read.parquet(f"{finished[stamp(as_of)]}/state")
    before = run_before(finished, as_of)
    state = spark.read.parquet(f"{before}/state") if before else alerts.state_from_table(ctx.t.alert_state)
    if not enabled and not force:
        return state
    return run_alerts(ctx, state, new_run(root or new_output_path(spark, "alert_runs"), stamp(as_of)))
