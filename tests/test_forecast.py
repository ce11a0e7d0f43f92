"""Recursive forecasts checked against an independent step-by-step computation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.operators import forecast as fc
from stockwise.plans import demand_sql, forecasting
from tests.conftest import duck, sf_dir


def _holiday(d: dt.date) -> bool:
    return (d.weekday() >= 5 or (d.month == 8 and 13 <= d.day <= 15)
            or (d.month == 12 and d.day >= 29) or (d.month == 1 and d.day <= 3))


def _month_end(y: int, m: int) -> dt.date:
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def _features(mode: str, ds: dt.date, ext: list[float], index: int) -> dict:
    f = {"year": ds.year, "is_may": int(ds.month == 5), "is_june": int(ds.month == 6),
         "is_nov": int(ds.month == 11), "is_dec": int(ds.month == 12), "period_index": index}
    if mode == "weekly":
        week = ds.isocalendar()[1]
        f.update(week=week, week_sin=math.sin(2 * math.pi * week / 52), week_cos=math.cos(2 * math.pi * week / 52))
        days = [ds - dt.timedelta(days=i) for i in range(7)]
        lags, windows = (1, 2, 3, 4, 6, 8, 12, 26, 52), (4, 8)
    else:
        f.update(month=ds.month, month_sin=math.sin(2 * math.pi * ds.month / 12),
                 month_cos=math.cos(2 * math.pi * ds.month / 12))
        days = [dt.date(ds.year, ds.month, i) for i in range(1, ds.day + 1)]
        lags, windows = (1, 2, 3, 6, 12), (3,)
    f["holiday_days"] = sum(_holiday(d) for d in days)
    f["work_days"] = len(days) - f["holiday_days"]
    for k in lags:
        f[f"lag_{k}"] = ext[-k] if len(ext) >= k else 0.0
    for w in windows:
        frame = ext[-(w - 1):] + [ext[-1]]
        f[f"rolling_mean_{w}"] = float(np.mean(frame))
        f[f"rolling_std_{w}"] = float(np.std(frame))
    return f


def _expected(series_rows, model, mode, steps):
    ext = [r[1] for r in series_rows]
    last = series_rows[-1][0]
    out = []
    for s in range(1, steps + 1):
        if mode == "weekly":
            ds = last + dt.timedelta(days=7 * s)
        else:
            m0 = last.year * 12 + last.month - 1 + s
            ds = _month_end(m0 // 12, m0 % 12 + 1)
        f = _features(mode, ds, ext, len(series_rows) + s - 1)
        x = [f.get(n, 0.0) for n in model["feature_cols"]]
        x = [v if math.isfinite(v) else 0.0 for v in x]  # non-finite features count as 0
        r = model["intercept"] + float(np.dot(model["coef"], x))
        if model["use_log1p"]:
            try:
                p = math.expm1(r)
            except OverflowError:
                p = math.inf
        else:
            p = r
        p = max(p, 0.0)
        ext.append(p)
        out.append((s, ds, p))
    return out


def test_future_forecast_matches_step_by_step_recomputation(spark):
    data = sf_dir("sf0.01")
    got = forecasting.future_forecast(spark, data)
    con = duck(data)
    series = con.sql(demand_sql.DEMAND_SERIES).fetchall()
    by_product: dict = {}
    for product, mode, ds, y in series:
        by_product.setdefault(product, (mode, []))[1].append((ds, y))
    chosen = [r["product"] for r in got.select("product").distinct().orderBy("product").limit(12).collect()]
    models = {r["barcode"]: r for r in forecasting.Context(spark, data).current_models
              .where(F.col("barcode").isin(chosen) & (F.col("learner") == "ridge")).collect()}
    rows = got.where(F.col("product").isin(chosen)).collect()
    assert rows
    for product in chosen:
        mode, hist = by_product[product]
        m = models[product]
        if m["mode"] != mode:
            continue
        expected = _expected(sorted(hist), m.asDict(), mode, 24 if mode == "weekly" else 6)
        actual = sorted((r["step"], r["ds"], r["yhat"]) for r in rows if r["product"] == product)
        assert len(actual) == len(expected)
        for (s1, d1, p1), (s2, d2, p2) in zip(actual, expected):
            assert (s1, d1) == (s2, d2)
            if math.isinf(p2):
                assert p1 == p2, (product, s1)
            else:
                assert p1 == pytest.approx(p2, rel=1e-9, abs=1e-9), (product, s1)


def _series(spark, mode, values, product="p"):
    first = dt.date(2024, 1, 7) if mode == "weekly" else None
    label = lambda i: first + dt.timedelta(days=7 * i) if first else _month_end(2024 + i // 12, i % 12 + 1)
    return spark.createDataFrame([(product, mode, label(i), float(y)) for i, y in enumerate(values)],
                                 "product string, mode string, ds date, y double")


def _model(spark, mode, names, coef, intercept=0.0, use_log1p=False):
    return spark.createDataFrame([("p", mode, 1, names, intercept, coef, use_log1p)], "product string, mode string, model_id long, "
                                 "feature_cols array<string>, intercept double, coef array<double>, use_log1p boolean")


def test_half_of_last_value_model_forecasts_halving_steps(spark):
    out = fc.linear_forecast(_series(spark, "monthly", [10, 80]), _model(spark, "monthly", ["lag_1"], [0.5]), 3).collect()
    assert [round(r["yhat"], 9) for r in sorted(out, key=lambda r: r["step"])] == [40.0, 20.0, 10.0]


def test_smoothing_model_on_a_short_history(spark):
    out = fc.linear_forecast(_series(spark, "monthly", [10, 20, 60]), _model(spark, "monthly", ["rolling_mean_3"], [1.0]), 3).collect()
    assert [round(r["yhat"], 4) for r in sorted(out, key=lambda r: r["step"])] == [46.6667, 51.1111, 49.6296]
    one = fc.linear_forecast(_series(spark, "weekly", [8]), _model(spark, "weekly", ["rolling_mean_8", "rolling_std_8"], [0.5, 9.0]), 1)
    # Frames: 8 8; then 8 4 4; and so on.
    assert round(one.where("step = 1").first()["yhat"], 9) == 4.0
    assert round(one.where("step = 2").first()["yhat"], 6) == round(16 / 6 + 9 * np.std([8, 4, 4]), 6)


def test_customer_features_of_short_series_average_what_there_is(spark):
    series = _series(spark, "monthly", [5, 5, 5])
    stats = {c: 0.0 for c in fc.CUSTOMER_FEATURES}
    customer = series.select("product", "mode", "ds", *[F.lit(v).alias(c) for c, v in stats.items()]).withColumn(
        "cust_unique", F.month("ds").cast("double"))
    out = fc.linear_forecast(series, _model(spark, "monthly", ["cust_unique"], [1.0]), 3, customer).collect()
    first, second = 2.0, 2.0
    assert [round(r["yhat"], 9) for r in sorted(out, key=lambda r: r["step"])] == [first, second, (2 + 3 + 2 + 2) / 4]


def test_consumption_prefix_law_and_no_model_zero(spark):
    cons = forecasting.consumption_forecast(spark, sf_dir("sf0.01")).collect()
    assert cons
    for r in cons:
        assert r["c6"] >= r["c1"] >= 0
        if not r["has_model"]:
            assert r["c1"] == 0 and r["c6"] == 0
