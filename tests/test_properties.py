"""Properties of the demand series on generated shipment tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockwise.operators import features, series
from stockwise.sources.key_lists import read_key_lists

SCHEMA = ("line_id long, shipped_at timestamp_ntz, barcode string, quantity double, customer_id string, "
          "loaded_at timestamp_ntz")

row = st.tuples(
    st.sampled_from(["A", "B", "B ", "", None]),
    st.integers(min_value=0, max_value=900),
    st.one_of(st.floats(min_value=-5, max_value=50), st.just(float("nan")), st.none()),
    st.booleans(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), weekly=st.booleans())
def test_series_conserve_quantity_have_no_gaps_and_ignore_partitioning(spark, rows, weekly):
    base = dt.datetime(2024, 1, 1, 9)
    data = [(i, base + dt.timedelta(days=d) if dated else None, b, q, None, base)
            for i, (b, d, q, dated) in enumerate(rows)]
    shipments = spark.createDataFrame(data, SCHEMA)
    lists = read_key_lists(spark.createDataFrame(
        [(1, "weekly", '["A", "B"]' if weekly else "[]")], "file_id long, list_name string, payload string"))
    got = series.demand_series(shipments, lists).collect()
    again = series.demand_series(shipments.repartition(3), lists).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    expected: dict = {}
    for b, d, q, dated in rows:
        if dated and b is not None and b.strip() and q is not None and q == q and q > 0:
            expected[b] = expected.get(b, 0.0) + q
    totals: dict = {}
    dates: dict = {}
    for r in got:
        totals[r["product"]] = totals.get(r["product"], 0.0) + r["y"]
        dates.setdefault(r["product"], []).append((r["mode"], r["ds"]))
    assert totals.keys() == expected.keys()
    for product, total in totals.items():
        assert abs(total - expected[product]) < 1e-9
        labels = sorted(ds for _, ds in dates[product])
        mode = dates[product][0][0]
        for a, b in zip(labels, labels[1:]):
            if mode == "weekly":
                assert (b - a).days == 7
            else:
                assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1


def test_calendar_features_are_worked_out_once_per_label(spark):
    # Made-up demand: both products share their periods.
    demand = spark.createDataFrame([(p, "monthly", dt.date(2024, m, 28), 1.0) for p in "AB" for m in (1, 2)],
                                   "product string, mode string, ds date, y double").withColumn("ds", F.last_day("ds"))
    plan = features.all_features(demand)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    labels = next(i for i, line in enumerate(plan) if "Aggregate" in line and "mode" in line)
    assert not [line for line in plan[labels + 1:] if "filter(sequence" in line]
    assert [line for line in plan[:labels + 1] if "filter(sequence" in line]
    found = {(r["product"], r["month"]): r["holiday_days"] for r in features.all_features(demand).collect()}
    assert found == {("A", 1): 11, ("B", 1): 11, ("A", 2): 8, ("B", 2): 8}
