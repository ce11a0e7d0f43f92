"""Streams equal their batch counterparts, across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockwise.operators import alerts
from stockwise.plans import alerting, demand
from stockwise.plans.common import Context, consumption
from stockwise.plans.runs import new_run
from stockwise.session import TABLE_NAMES
from stockwise.streaming import alert_stream, demand_stream
from tests.conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_demand_stream_equals_monthly_demand_across_a_restart(spark):
    src = sf_dir("sf0.001")
    table = pq.read_table(f"{src}/shipment_rows.parquet")
    work = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    loaded = table.column("loaded_at")
    cuts = [dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1)]
    masks = [pc.less(loaded, cuts[0]),
             pc.and_(pc.greater_equal(loaded, cuts[0]), pc.less(loaded, cuts[1])),
             pc.greater_equal(loaded, cuts[1])]
    for part, mask in enumerate(masks):
        # Large tables are folders of files.
        os.makedirs(f"{work}/shipment_rows_{part}.parquet")
        pq.write_table(table.filter(mask), f"{work}/shipment_rows_{part}.parquet/part-0.parquet")
    root = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    # A stop while a batch was being written leaves its folder unfinished.
    os.makedirs(f"{root}/batches/{0:012d}/{9:012d}-unfinished/totals/_temporary")
    first = demand_stream.start_demand_stream(spark, work, root, file_glob="shipment_rows_[01].parquet",
                                              max_files_per_trigger=1)
    first.awaitTermination()
    again = demand_stream.start_demand_stream(spark, work, root, file_glob="shipment_rows_*.parquet",
                                              max_files_per_trigger=1)
    again.awaitTermination()
    # A batch done again counts once.
    demand_stream.batch_totals(spark.read.parquet(f"{work}/shipment_rows_0.parquet")).write.parquet(
        f"{new_run(f'{root}/batches', f'{0:012d}')}/totals")
    got = demand_stream.demand_table(spark, root)
    assert _rows(got.select("product", "ds", "y")) == _rows(demand.monthly_demand(spark, src))


def test_alert_stream_equals_runs_per_count_day(spark):
    src = sf_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="alert-src-", dir="/tmp")
    for name in TABLE_NAMES:
        if name != "stock_counts":
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{work}/{name}.parquet")
    counts = pq.read_table(f"{src}/stock_counts.parquet")
    counts = counts.filter(pc.greater_equal(counts.column("counted_at"), dt.datetime(2025, 12, 15)))
    # The same counts whole, and split by product, so that every day comes in both files.
    middle = sorted(set(counts.column("barcode").to_pylist()))[counts.num_rows // 7]
    first = pc.less(counts.column("barcode"), middle)
    pq.write_table(counts.filter(first), f"{work}/stock_counts_a.parquet")
    pq.write_table(counts.filter(pc.invert(first)), f"{work}/stock_counts_b.parquet")
    pq.write_table(counts, f"{work}/whole.parquet")
    roots = [tempfile.mkdtemp(prefix="alert-out-", dir="/tmp") for _ in range(2)]
    alert_stream.start_alert_stream(spark, work, roots[0], max_files_per_trigger=1).awaitTermination()
    alert_stream.start_alert_stream(spark, work, roots[1], file_glob="whole*.parquet").awaitTermination()
    streamed = [_rows(alert_stream.alert_state(spark, work, root)) for root in roots]
    assert streamed[0] == streamed[1]
    # A batch applied again changes nothing.
    alert_stream.apply_counts(spark, work, roots[1], spark.read.parquet(f"{work}/stock_counts_b.parquet"), 1)
    assert _rows(alert_stream.alert_state(spark, work, roots[1])) == streamed[0]

    late = spark.read.parquet(f"{work}/whole.parquet")
    state = alerts.state_from_table(spark.read.parquet(f"{src}/alert_state.parquet"))
    expected = consumption(Context(spark, work))
    for day in sorted({r[0] for r in late.select(F.to_date("counted_at")).collect()}):
        ctx = Context(spark, work).replaced(f"{day + dt.timedelta(days=1)} 00:00:00", stock_counts=late)
        state = alerting.run_alerts(ctx, state, os.path.join(tempfile.mkdtemp(prefix="alert-batch-", dir="/tmp"), "run"), expected)
    assert streamed[0] == _rows(state)


def test_a_count_day_reads_only_its_own_counts(spark, monkeypatch):
    read = []
    monkeypatch.setattr(alert_stream, "run_alerts", lambda ctx, state, *rest: read.append(
        (ctx.t.stock_counts.count(), ctx.stock.count())) or state)
    src, root = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="alert-out-", dir="/tmp")
    counts = spark.read.parquet(f"{src}/stock_counts.parquet").where("counted_at >= '2025-12-15'")
    alert_stream.apply_counts(spark, src, root, counts, 0)
    assert len(read) == counts.select(F.to_date("counted_at")).distinct().count() > 1
    assert all(counted == products for counted, products in read)
