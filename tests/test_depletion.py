"""Cover, part depletion, alert and status rules on small hand-made rows."""

from __future__ import annotations

import pytest

from stockwise.operators import depletion


def test_product_cover_special_values(spark):
    products = spark.createDataFrame([("a", "monthly"), ("b", "monthly"), ("c", "monthly"), ("d", "monthly")],
                                     "product string, mode string")
    stock = spark.createDataFrame([("a", 50.0), ("b", 0.0), ("c", 50.0)], "barcode string, on_hand double")
    cons = spark.createDataFrame([("a", True, 100.0), ("b", True, 0.0), ("c", True, 0.0), ("d", True, 100.0)],
                                 "product string, has_model boolean, c1 double")
    got = {r["product"]: (r["months_left"], r["days_left"])
           for r in depletion.product_cover(products, stock, cons).collect()}
    assert got == {"a": (0.5, 15.0), "b": (0.0, 0.0), "c": (9999.0, 9999.0), "d": (None, None)}


def test_parts_days_alerts_and_level(spark):
    bom = spark.createDataFrame([("a", " bolt\t", 40.0)], "barcode string, part_name string, part_stock double")
    products = spark.createDataFrame([("a", "monthly")], "product string, mode string")
    stock = spark.createDataFrame([("a", 60.0)], "barcode string, on_hand double")
    cons = spark.createDataFrame([("a", 100.0, 600.0)], "product string, c1 double, c6 double")
    dep = depletion.parts_depletion(bom, products, stock, cons, "2026-01-01 00:00:00")
    row = dep.collect()[0]
    assert row["supply"] == 100.0
    assert row["days_6m"] == pytest.approx(100 / 600 * 181)
    assert row["days_1m"] == pytest.approx(100 / 100 * 31)
    kinds = sorted((r["horizon"], r["kind"]) for r in depletion.parts_alerts(dep).collect())
    assert kinds == [("6month", "alert")]
    lv = depletion.alert_levels(dep).collect()[0]
    assert lv["part_name"] == "bolt" and lv["level"] == "6month"


def test_null_days_are_warnings_and_unknown(spark):
    dep = spark.createDataFrame([("a", "monthly", "x", 1.0, 1.0, 2.0, 0.0, 0.0, None, None)],
                                "product string, mode string, part_name string, on_hand double, part_stock double, "
                                "supply double, c1 double, c6 double, days_6m double, days_1m double")
    assert sorted(r["kind"] for r in depletion.parts_alerts(dep).collect()) == ["warning", "warning"]
    st = depletion.stock_status_report(dep).collect()[0]
    assert (st["status_6m"], st["status_1m"]) == ("unknown", "unknown")
