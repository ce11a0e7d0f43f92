"""Approximate aggregates stay within their stated error bounds of the exact values."""

from __future__ import annotations

import math
from datetime import datetime

from stockwise.operators import customers
from stockwise.plans import demand
from tests.conftest import sf_dir


def test_approx_customer_counts_within_bounds(spark):
    data = sf_dir("sf0.01")
    exact = {(r["product"], r["ds"]): r["cust_unique"] for r in demand.customer_period_stats(spark, data).collect()}
    approx = {(r["product"], r["ds"]): r["approx_customers"]
              for r in demand.approx_customer_counts(spark, data).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_quartiles_lie_within_rank_bounds(spark):
    data = sf_dir("sf0.01")
    values: dict = {}
    for r in demand.demand_series(spark, data).collect():
        values.setdefault(r["product"], []).append(r["y"])
    for r in demand.approx_outlier_caps(spark, data).collect():
        ys = sorted(values[r["product"]])
        n = len(ys)
        for q, got in ((0.25, r["approx_q25"]), (0.75, r["approx_q75"])):
            lo = ys[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = ys[min(n, math.ceil((q + 0.01) * n) + 1) - 1]
            assert lo <= got <= hi, (r["product"], q)
        cap = max(r["approx_q75"] + 1.5 * max(r["approx_q75"] - r["approx_q25"], 1e-6), 0.0)
        assert math.isclose(r["cap"], cap, rel_tol=1e-12, abs_tol=1e-12)


def test_customers_of_small_groups_are_counted_one_by_one(spark):
    """A sketch keeps its first customers apart, so it is small and exact where there are few."""
    # Made-up shipments: products with 1, 40 and 1500 customers, each ordering twice.
    rows = spark.createDataFrame(
        [(f"P{n}", datetime(2024, 3, 1 + i % 28), 1.0, f"C{i % n}") for n in (1, 40, 1500) for i in range(2 * n)],
        "barcode string, shipped_at timestamp_ntz, quantity double, customer_id string")
    lists = spark.createDataFrame([], "list_name string, product string")
    counts = customers.approx_customer_counts(rows, lists).collect()
    assert {r["product"]: r["approx_customers"] for r in counts} == {"P1": 1.0, "P40": 40.0, "P1500": 1500.0}
