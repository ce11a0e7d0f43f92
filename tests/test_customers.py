"""Shipments are dealt out before they are summed, so that a task's memory doesn't follow what it reads."""

from __future__ import annotations

from datetime import datetime

import pytest

from stockwise.operators import customers, series

LISTS = "list_name string, product string"


@pytest.fixture
def shipments(spark):
    # Made-up shipments: customer A takes 3 of 4 pieces in March, unknown customers don't count, April has one.
    rows = [("P", datetime(2024, 3, 1), 1.0, "A"), ("P", datetime(2024, 3, 9), 2.0, "A"), ("P", datetime(2024, 3, 9), 1.0, "B"),
            ("P", datetime(2024, 3, 9), 50.0, "nan"), ("P", datetime(2024, 4, 2), 5.0, "B"), ("Q", datetime(2024, 4, 2), 5.0, None)]
    return spark.createDataFrame(rows, "barcode string, shipped_at timestamp_ntz, quantity double, customer_id string")


def test_rows_are_dealt_out_before_they_are_summed(spark, shipments):
    stats = customers.customer_period_stats(shipments, spark.createDataFrame([], LISTS))
    assert {(str(r["ds"]), r["cust_unique"], r["cust_top_share"]) for r in stats.collect()} == {
        ("2024-03-31", 2.0, 0.75), ("2024-04-30", 1.0, 1.0)}
    # The plan reads from the result down to the source: below the deal by customer, nothing is summed.
    plan = stats._jdf.queryExecution().sparkPlan().toString()
    dealt = max(i for i, line in enumerate(plan.splitlines()) if "REPARTITION" in line and "customer" in line)
    assert not [line for line in plan.splitlines()[dealt:] if "Aggregate" in line and "customer" in line]


def test_customer_features_use_the_dealt_rows(spark, shipments):
    lists = spark.createDataFrame([], LISTS)
    demand = series.demand_series(shipments, lists)
    table = customers.customer_features(demand, customers.customer_period_stats(shipments, lists))
    assert "REPARTITION" in table._jdf.queryExecution().sparkPlan().toString()
    found = {(r["product"], str(r["ds"])): (r["cust_unique"], r["cust_unique_roll"], r["cust_top_share_roll"]) for r in table.collect()}
    assert found == {("P", "2024-03-31"): (2.0, 2.0, 0.75), ("P", "2024-04-30"): (1.0, 1.5, 0.875), ("Q", "2024-04-30"): (0.0, 0.0, 0.0)}


def test_demand_is_dealt_out_before_it_is_summed(spark, shipments):
    demand = series.demand_series(shipments, spark.createDataFrame([], LISTS))
    assert {(r["product"], str(r["ds"]), r["y"]) for r in demand.collect()} == {
        ("P", "2024-03-31", 54.0), ("P", "2024-04-30", 5.0), ("Q", "2024-04-30", 5.0)}
    plan = demand._jdf.queryExecution().sparkPlan().toString().splitlines()
    dealt = max(i for i, line in enumerate(plan) if "REPARTITION" in line and "day" in line)
    assert not [line for line in plan[dealt:] if "Aggregate" in line and "day" in line]
