"""Forecasts from stored models: recursive linear forecasts, trend lines, consumption.

Step t+1 needs the prediction of step t, which no window can express.  Each
product is therefore reduced to one row holding its recent history (at
most 53 weeks or 13 months, enough for every lag), its model and the
calendar features of its future periods (computed in the JVM).  One
``mapInPandas`` pass then advances all products of a batch together, one
step at a time.  Row size is bounded by the horizon, never by the data volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.feature_sets import CUSTOMER_FEATURES, MONTHLY_LAGS, MONTHLY_WINDOWS, WEEKLY_LAGS, WEEKLY_WINDOWS
from stockwise.functions import calendar as cal
from stockwise.functions.metrics import accuracy_aggregates
from stockwise.operators.features import VECTOR_NAMES
from stockwise.operators.scoring import MODEL_COLUMNS, Models, linear_rows, padded
from stockwise.operators.series import TAIL_MONTHS, TAIL_WEEKS

# Calendar features handed to the recursion, in this order.
CALENDAR_NAMES = ("week", "year", "week_sin", "week_cos", "month", "month_sin", "month_cos",
                  "holiday_days", "work_days", "is_may", "is_june", "is_nov", "is_dec")

FORECAST_SCHEMA = "product string, mode string, model_id long, step int, ds date, yhat double"
# Values of a customer feature that its next value averages.
CUSTOMER_SPAN = 4


def steps_for(mode: Column, months: int) -> Column:
    """Forecast steps covering ``months`` months: 4 weeks per month, or 1 step per month."""
    return F.when(mode == "weekly", F.lit(4 * months)).otherwise(F.lit(months))


def _future_calendar(last_ds: Column, mode: Column, n_steps: Column) -> tuple[Column, Column]:
    """Arrays of future labels and of their calendar features (JVM-side)."""
    def label(s):
        return cal.next_label(last_ds, mode, s)

    def features(s):
        ds = label(s)
        w = cal.weekly_calendar_columns(ds)
        m = cal.monthly_calendar_columns(ds)
        is_w = mode == "weekly"
        hol = cal.holiday_days(ds, mode)
        values = {
            "week": F.when(is_w, w["week"]), "year": w["year"],
            "week_sin": F.when(is_w, w["week_sin"]), "week_cos": F.when(is_w, w["week_cos"]),
            "month": F.when(~is_w, m["month"]), "month_sin": F.when(~is_w, m["month_sin"]),
            "month_cos": F.when(~is_w, m["month_cos"]),
            "holiday_days": hol, "work_days": cal.work_days(ds, mode, hol),
            "is_may": w["is_may"], "is_june": w["is_june"], "is_nov": w["is_nov"], "is_dec": w["is_dec"],
        }
        return F.array(*[F.coalesce(values[n].cast("double"), F.lit(0.0)) for n in CALENDAR_NAMES])

    steps = F.sequence(F.lit(1), n_steps)
    return F.transform(steps, label), F.transform(steps, features)


def forecast_inputs(series: DataFrame, models: DataFrame, months: int = 6,
                    customer: DataFrame | None = None) -> DataFrame:
    """One row per (product, model): recent history, model and future calendar.

    ``models`` are rows of ``scoring``; a product may have several.
    """
    w_desc = Window.partitionBy("product").orderBy(F.desc("ds"))
    keep = F.when(F.col("mode") == "weekly", F.lit(TAIL_WEEKS)).otherwise(F.lit(TAIL_MONTHS))
    s = series
    cust_cols = []
    if customer is not None:
        s = s.join(customer.drop("mode"), ["product", "ds"], "left")
        cust_cols = list(CUSTOMER_FEATURES)
    ranked = (s.withColumn("_rn", F.row_number().over(w_desc))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("product"))))
    tail = ranked.where(F.col("_rn") <= keep)
    hist = tail.groupBy("product").agg(
        F.any_value("mode").alias("mode"),
        F.any_value("_n").alias("n"),
        F.max("ds").alias("last_ds"),
        F.sort_array(F.collect_list(F.struct("ds", "y", *cust_cols))).alias("_h"),
    )
    hist = hist.withColumn("hist", F.col("_h.y"))
    for c in cust_cols:
        hist = hist.withColumn(c, F.slice(F.col(f"_h.{c}"), F.greatest(F.size("_h") - (CUSTOMER_SPAN - 1), F.lit(1)), CUSTOMER_SPAN))
    for c in CUSTOMER_FEATURES:
        if c not in cust_cols:
            hist = hist.withColumn(c, F.lit(None).cast("array<double>"))
    joined = hist.drop("_h").join(models, ["product", "mode"])
    # Series end at few different periods, so the calendar after each of them is worked out once and joined.
    fut_ds, fut_cal = _future_calendar(F.col("last_ds"), F.col("mode"), steps_for(F.col("mode"), months))
    ends = series.groupBy("product").agg(F.any_value("mode").alias("mode"), F.max("ds").alias("last_ds")).select("mode", "last_ds").distinct()
    future = ends.select("mode", "last_ds", fut_ds.alias("fut_ds"), F.flatten(fut_cal).alias("fut_cal"))
    return joined.join(F.broadcast(future), ["mode", "last_ds"]).select(
        "product", "mode", F.col("n").cast("long").alias("n"), "hist", "fut_ds", "fut_cal", *CUSTOMER_FEATURES, *MODEL_COLUMNS)


def forecast_together(rows: pd.DataFrame, weekly: bool) -> np.ndarray:
    """Forecasts of all rows of ``forecast_inputs`` of one mode, a column per step.

    Each prediction becomes the next step's history.
    """
    models = Models(rows)
    steps = len(rows["fut_ds"].iloc[0])
    calendar = np.stack(list(rows["fut_cal"])).reshape(len(rows), steps, len(CALENDAR_NAMES))
    lengths = rows["hist"].str.len().to_numpy()
    # Newest values first, so that periods before a series are the zeros behind it.
    past = padded([h[::-1] for h in rows["hist"]], TAIL_WEEKS)
    customers = {c: padded([None if h is None else h[::-1] for h in rows[c]], CUSTOMER_SPAN) for c in CUSTOMER_FEATURES}
    known = {c: np.array([0 if h is None else len(h) for h in rows[c]]) for c in CUSTOMER_FEATURES}
    place = {name: i for i, name in enumerate(VECTOR_NAMES)}
    values = np.zeros((len(rows), len(VECTOR_NAMES)))
    out = np.zeros((len(rows), steps))
    for step in range(steps):
        values[:, [place[name] for name in CALENDAR_NAMES]] = calendar[:, step]
        for lag in WEEKLY_LAGS if weekly else MONTHLY_LAGS:
            values[:, place[f"lag_{lag}"]] = past[:, lag - 1]
        for window in WEEKLY_WINDOWS if weekly else MONTHLY_WINDOWS:
            # The newest value stands in for the unknown one.
            frame = past[:, [0, *range(window - 1)]]
            inside = np.arange(window) <= lengths[:, None] + step
            size = inside.sum(axis=1)
            mean = frame.sum(axis=1) / size
            spread = np.where(inside, frame - mean[:, None], 0.0)
            values[:, place[f"rolling_mean_{window}"]] = mean
            values[:, place[f"rolling_std_{window}"]] = np.sqrt((spread ** 2).sum(axis=1) / size)
        values[:, place["period_index"]] = rows["n"] + step
        for name, recent in customers.items():
            size = np.minimum(known[name] + step * (known[name] > 0), CUSTOMER_SPAN)
            values[:, place[name]] = mean = recent.sum(axis=1) / np.maximum(size, 1)
            customers[name] = np.column_stack([mean, recent[:, :-1]])
        out[:, step] = models.predict(values)
        past = np.column_stack([out[:, step], past[:, :-1]])
    return out


def _forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for mode, rows in batch.groupby("mode"):
            with np.errstate(all="ignore"):
                yhat = forecast_together(rows, mode == "weekly")
            steps = yhat.shape[1]
            yield pd.DataFrame({
                **{c: np.repeat(rows[c].array, steps) for c in ("product", "mode", "model_id")},
                "step": np.tile(np.arange(1, steps + 1), len(rows)), "ds": np.concatenate(list(rows["fut_ds"])), "yhat": yhat.ravel()})


def recursive_forecasts(inputs: DataFrame) -> DataFrame:
    """Forecasts of every row of ``forecast_inputs``: product, mode, model_id, step, ds and yhat."""
    return inputs.mapInPandas(_forecast_batches, FORECAST_SCHEMA)


def linear_forecast(series: DataFrame, models: DataFrame, months: int = 6, customer: DataFrame | None = None) -> DataFrame:
    """Recursive forecasts from stored linear models: product, mode, step, ds and yhat."""
    return recursive_forecasts(forecast_inputs(series, linear_rows(models), months, customer)).drop("model_id")


def trend_forecast(series: DataFrame, models: DataFrame, months: int = 6) -> DataFrame:
    """Trend models read as a line over the period index: yhat = max(0, a + b * index).

    Steps start at index n (the series length); the log flag is ignored.
    """
    last = series.groupBy("product").agg(
        F.any_value("mode").alias("mode"), F.count(F.lit(1)).alias("n"), F.max("ds").alias("last_ds"))
    steps = last.join(models, ["product", "mode"]).select(
        "product", "mode", "n", "last_ds", "intercept", "coef",
        F.explode(F.sequence(F.lit(1), steps_for(F.col("mode"), months))).alias("step"))
    index = F.col("n") + F.col("step") - 1
    yhat = F.greatest(F.lit(0.0), F.col("intercept") + F.col("coef")[0] * index)
    return steps.select(
        "product", "mode", F.col("step").cast("int").alias("step"),
        index.cast("int").alias("period_index"),
        cal.next_label(F.col("last_ds"), F.col("mode"), F.col("step")).alias("ds"),
        yhat.alias("yhat"))


def consumption(products: DataFrame, forecasts: DataFrame, models: DataFrame, months: int = 6) -> DataFrame:
    """Forecast consumption per product over 1 and ``months`` months.

    ``products`` has product and mode; ``models`` marks which have a current
    model.  A weekly month is four weekly steps.  No model means zero.
    """
    short = F.when(F.col("mode") == "weekly", F.lit(4)).otherwise(F.lit(1))
    long_ = steps_for(F.col("mode"), months)
    sums = forecasts.groupBy("product", "mode").agg(
        F.sum(F.when(F.col("step") <= short, F.col("yhat")).otherwise(0.0)).alias("c1"),
        F.sum(F.when(F.col("step") <= long_, F.col("yhat")).otherwise(0.0)).alias("c6"))
    have = models.select("product", "mode").distinct().withColumn("has_model", F.lit(True))
    return (
        products.select("product", "mode")
        .join(have, ["product", "mode"], "left")
        .join(sums, ["product", "mode"], "left")
        .select("product", "mode", F.coalesce("has_model", F.lit(False)).alias("has_model"),
                F.when(F.col("has_model"), F.coalesce("c1", F.lit(0.0))).otherwise(0.0).alias("c1"),
                F.when(F.col("has_model"), F.coalesce("c6", F.lit(0.0))).otherwise(0.0).alias("c6"))
    )


def linear_score(features: Column, coef: Column, intercept: Column, use_log1p: Column) -> Column:
    """intercept + coef . features, inverted from log if flagged, floored at 0 (JVM-side)."""
    dot = F.aggregate(F.zip_with(coef, features, lambda c, x: c * x), F.lit(0.0), lambda a, b: a + b)
    r = intercept + dot
    p = F.when(F.coalesce(use_log1p, F.lit(False)), F.expm1(r)).otherwise(r)
    return F.greatest(p, F.lit(0.0))


def fitted_history(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Score every history row with its product's model and measure the fit."""
    scored = inputs.join(models.select("product", "mode", "intercept", "coef", "use_log1p"),
                         ["product", "mode"])
    scored = scored.withColumn("yhat", linear_score(F.col("features"), F.col("coef"),
                                                    F.col("intercept"), F.col("use_log1p")))
    return scored.groupBy("product", "mode").agg(*accuracy_aggregates("yhat", "y"))
