"""Notice state over successive runs: first notices, reminders, restock reset, failed delivery."""

from __future__ import annotations

import datetime as dt

from stockwise.operators import alerts

STATE = "product string, part_name string, last_supply double, first_notified_at timestamp_ntz, " \
        "month1_sent boolean, month6_sent boolean"
LEVELS = "product string, part_name string, level string, supply double"


def _run(spark, state_rows, level_rows, day, failed=()):
    as_of = f"{dt.date(2025, 1, 1) + dt.timedelta(days=day)} 00:00:00"
    state = spark.createDataFrame(state_rows, STATE)
    levels = spark.createDataFrame(level_rows, LEVELS)
    t = alerts.alert_transition(state, levels, as_of)
    notices = {(r["product"], r["part_name"]): r["notice"] for r in t.collect()}
    failed_df = spark.createDataFrame(list(failed), "product string, part_name string")
    new_state = [tuple(r) for r in alerts.alert_acknowledge(t, failed_df, as_of).collect()]
    return notices, new_state


def _sequence(spark, days, supplies=None, failed_on=()):
    state, out = [], []
    for i, day in enumerate(days):
        supply = supplies[i] if supplies else 50.0
        failed = [("p", "bolt")] if day in failed_on else []
        notices, state = _run(spark, state, [("p", "bolt", "1month", supply)], day, failed)
        out.append(notices[("p", "bolt")])
    return out


def test_flat_supply_gets_initial_then_reminders(spark):
    assert _sequence(spark, [0, 10, 30, 180, 200]) == ["initial", None, "1month", "6month", None]


def test_late_runs_send_one_reminder_per_run(spark):
    assert _sequence(spark, [0, 200, 201]) == ["initial", "1month", "6month"]


def test_restock_resets_and_notifies_again_next_run(spark):
    assert _sequence(spark, [0, 5, 6], supplies=[50.0, 80.0, 80.0]) == ["initial", None, "initial"]


def test_failed_delivery_comes_back(spark):
    assert _sequence(spark, [0, 1], failed_on=(0,)) == ["initial", "initial"]


def test_recovery_deletes_and_absent_keys_keep_state(spark):
    t0 = dt.datetime(2024, 12, 1)
    state = [("p", "bolt", 50.0, t0, False, False), ("q", "nut", 9.0, t0, True, False)]
    levels = [("p", "bolt", None, 60.0)]
    notices, new_state = _run(spark, state, levels, 0)
    assert notices == {("p", "bolt"): None, ("q", "nut"): None}
    assert new_state == [("q", "nut", 9.0, t0, True, False)]
