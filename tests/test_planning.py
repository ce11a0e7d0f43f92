"""Runs that continue from one another: restarts, late rows, repeated runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from stockwise.operators.alerts import OUTBOX_SCHEMA
from stockwise.plans import alerting, planning, training
from stockwise.plans.runs import write_run_counts
from stockwise.session import TABLE_NAMES
from stockwise.sources.model_store import MODEL_SCHEMA
from stockwise.sources.stock import current_stock
from tests.conftest import sf_dir

RUNS = planning.QUARTER[:2]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def copy_tables(spark, **changed):
    """A data folder like the small one, with some tables changed."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in TABLE_NAMES:
        table = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        changed.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_replay_survives_a_restart_and_ignores_later_shipments(spark):
    whole = tempfile.mkdtemp(prefix="planning-", dir="/tmp")
    expected = rows(planning.planning_replay(spark, sf_dir("sf0.001"), RUNS, whole))
    assert {r[0].isoformat(" ") for r in expected} == set(RUNS)
    # The log as it stood at the last run, with one run, a stop, and then the other.
    earlier = copy_tables(spark, shipment_rows=lambda t: t.where(F.col("loaded_at") < RUNS[-1]))
    parts = tempfile.mkdtemp(prefix="planning-", dir="/tmp")
    planning.planning_run(spark, earlier, RUNS[0], parts)
    assert rows(planning.planning_replay(spark, earlier, RUNS, parts)) == expected
    # The second run trains only what the first could not: 15 days are not 30.
    status = [spark.read.parquet(f"{folder}/training/status") for folder in planning.finished_runs(spark, parts).values()]
    assert status[1].where("status = 'ok'").join(status[0].where("status = 'ok'"), "product").count() == 0


def test_each_run_finds_its_stock_in_its_own_counts(spark):
    # Made-up counts: a tie, a row that comes twice, nulls in every column, one at a run's own time and one after all runs.
    counts = spark.sql("""SELECT CAST(at AS timestamp_ntz) AS counted_at, CAST(id AS bigint) AS count_id, barcode, CAST(n AS double) AS on_hand
        FROM VALUES ('2025-09-01 08:00:00', 1, 'A', 5), ('2025-10-01 00:00:00', 3, 'A', 7), ('2025-10-01 00:00:00', 2, 'A', 8),
        ('2025-10-20 09:00:00', 4, 'A', -1), ('2025-10-05 09:00:00', 5, 'B', null), ('2025-10-05 09:00:00', 5, 'B', null),
        (null, 6, 'B', 9), ('2025-10-06 09:00:00', null, 'C', 2), ('2025-10-02 09:00:00', 7, null, 3), ('2026-02-01 09:00:00', 8, 'D', 4)
        AS t(at, id, barcode, n)""")
    runs = ("2025-11-01 00:00:00", "2025-10-01 00:00:00", "2025-10-16 00:00:00", "2025-08-01 00:00:00")
    written = write_run_counts(counts, runs, tempfile.mkdtemp(prefix="counts-", dir="/tmp") + "/counts")
    for as_of in runs:
        own = written.where(F.col("run_at") == F.lit(as_of).cast("timestamp_ntz"))
        assert rows(current_stock(own, as_of)) == rows(current_stock(counts, as_of))
        assert own.count() == current_stock(counts, as_of).count()
    nothing = write_run_counts(counts.limit(0), runs, tempfile.mkdtemp(prefix="counts-", dir="/tmp") + "/counts")
    assert current_stock(nothing, runs[0]).count() == 0


def test_runs_share_one_reading_of_the_input(spark):
    history = planning.read_history(spark, sf_dir("sf0.001"), RUNS, tempfile.mkdtemp(prefix="history-", dir="/tmp"))
    ctx = history.seen_at(RUNS[1], spark.createDataFrame([], MODEL_SCHEMA))
    read_again = alerting.alert_levels_for_run(ctx, ctx.assigned.selectExpr("product", "1D AS c1", "1D AS c6"), history.parts).inputFiles()
    assert read_again and not [file for file in read_again if file.startswith(f"file://{sf_dir('sf0.001')}")]


def test_a_failed_fit_keeps_the_old_model(spark, monkeypatch):
    data = sf_dir("sf0.001")
    ctx = training.Context(spark, data)
    products = ctx.assigned.limit(3)
    fit = training.tr.train_ridge
    monkeypatch.setattr(training.tr, "train_ridge", lambda r: fit(r).withColumn("error", F.lit("singular matrix")))
    folder = tempfile.mkdtemp(prefix="training-", dir="/tmp")
    store = training.train_products(ctx, products, folder + "/run")
    assert store.count() == ctx.t.saved_models.count()
    summary = spark.read.parquet(f"{folder}/run/summary").first()
    assert (summary["trained"], summary["failed"], len(summary["failed_keys"])) == (0, 3, 3)


def test_alert_runs_continue_from_the_last_one(spark):
    data, root = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    first = rows(alerting.parts_alert_run(spark, data, "2026-01-01 00:00:00", root=root))
    assert rows(alerting.parts_alert_run(spark, data, "2026-01-01 00:00:00", root=root)) == first
    alerting.parts_alert_run(spark, data, "2026-01-02 00:00:00", root=root).count()
    outboxes = [spark.read.schema(OUTBOX_SCHEMA).parquet(f"{folder}/outbox") for folder in planning.finished_runs(spark, root).values()]
    assert [o.where("notice = 'initial'").count() > 0 for o in outboxes] == [True, False]


def test_a_repeated_outbox_replaces_its_partition(spark):
    data, path = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="outbox-", dir="/tmp")
    first = rows(alerting.alert_outbox(spark, data, output_path=path))
    later = alerting.alert_outbox(spark, data, "2026-01-03 00:00:00", output_path=path).count()
    assert rows(alerting.alert_outbox(spark, data, output_path=path)) == first
    assert spark.read.parquet(path).count() == len(first) + later


def test_every_active_product_has_a_ridge_row(spark):
    data = sf_dir("sf0.001")
    folder = copy_tables(spark, shipment_rows=lambda t: t.unionByName(t.limit(1).withColumns(
        {"barcode": F.lit("NEVER-DATED"), "shipped_at": F.lit(None).cast("timestamp_ntz")})))
    found = {r["product"]: r for r in training.train_ridge(spark, folder).collect()}
    assert len(found) == training.Context(spark, folder).assigned.count() > training.Context(spark, data).assigned.count()
    assert (found["NEVER-DATED"]["n_periods"], found["NEVER-DATED"]["coef"]) == (0, None)
