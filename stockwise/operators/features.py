"""Training and prediction features: calendar, lags and rolling statistics.

All features are window functions over a product's series, which is already
partitioned by product, so building them adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.feature_sets import (CUSTOMER_FEATURES, MONTHLY_FEATURES, MONTHLY_LAGS, WEEKLY_FEATURES,
                                    WEEKLY_LAGS)
from stockwise.functions import calendar as cal
from stockwise.functions.numeric import finite_or_zero



def in_order():
    return Window.partitionBy("product").orderBy("ds")
ROLLING = (3, 4, 8)


def period_workdays(series: DataFrame) -> DataFrame:
    """Holiday and working-day counts of every distinct (mode, ds) label."""
    labels = series.select("mode", "ds").distinct()
    hol = cal.holiday_days(F.col("ds"), F.col("mode"))
    return labels.select("mode", "ds", hol.alias("holiday_days")).withColumn(
        "work_days", cal.work_days(F.col("ds"), F.col("mode"), F.col("holiday_days")))


def weekly_calendar(series: DataFrame) -> DataFrame:
    """Calendar features of every distinct weekly label."""
    labels = series.where(F.col("mode") == "weekly").select("ds").distinct()
    return labels.select("ds", *[c.alias(k) for k, c in cal.weekly_calendar_columns(F.col("ds")).items()])


def monthly_calendar(series: DataFrame) -> DataFrame:
    """Calendar features of every distinct monthly label."""
    labels = series.where(F.col("mode") == "monthly").select("ds").distinct()
    return labels.select("ds", *[c.alias(k) for k, c in cal.monthly_calendar_columns(F.col("ds")).items()])


def _lag_columns(y: str = "y") -> dict[str, F.Column]:
    weekly = F.col("mode") == "weekly"
    out = {}
    for k in WEEKLY_LAGS:
        lag = F.lag(y, k, 0.0).over(in_order())
        out[f"lag_{k}"] = lag if k in MONTHLY_LAGS else F.when(weekly, lag)
    return out


def _rolling_columns(y: str = "y") -> dict[str, F.Column]:
    weekly = F.col("mode") == "weekly"
    out = {}
    for k in ROLLING:
        frame = in_order().rowsBetween(-(k - 1), 0)
        use = ~weekly if k == 3 else weekly
        out[f"rolling_mean_{k}"] = F.when(use, F.avg(y).over(frame))
        out[f"rolling_std_{k}"] = F.when(use, F.stddev_pop(y).over(frame))
    return out


def lag_features(series: DataFrame) -> DataFrame:
    """Lagged demand, 0 before a series starts; lags outside the mode's set are null."""
    return series.select("product", "mode", "ds", *[c.alias(k) for k, c in _lag_columns().items()])


def rolling_features(series: DataFrame) -> DataFrame:
    """Rolling mean and population std including the current period, partial frames allowed."""
    return series.select("product", "mode", "ds", *[c.alias(k) for k, c in _rolling_columns().items()])


def _calendar_columns(ds: F.Column, mode: F.Column) -> dict[str, F.Column]:
    weekly = cal.weekly_calendar_columns(ds)
    monthly = cal.monthly_calendar_columns(ds)
    is_weekly = mode == "weekly"
    cols = {}
    for name in dict.fromkeys(list(weekly) + list(monthly)):
        if name in weekly and name in monthly:
            cols[name] = F.when(is_weekly, weekly[name]).otherwise(monthly[name])
        elif name in weekly:
            cols[name] = F.when(is_weekly, weekly[name])
        else:
            cols[name] = F.when(~is_weekly, monthly[name])
    hol = cal.holiday_days(ds, mode)
    cols["holiday_days"] = hol
    cols["work_days"] = cal.work_days(ds, mode, hol)
    return cols


def with_calendar(rows: DataFrame, label: str = "ds") -> DataFrame:
    """Adds the calendar features of a row's period label.

    All products share the same few labels, so each label's features are worked out once and joined.
    """
    features = _calendar_columns(F.col(label), F.col("mode"))
    labels = rows.select("mode", label).distinct().select("mode", label, *[c.alias(k) for k, c in features.items()])
    return rows.join(F.broadcast(labels), ["mode", label], "left")


def all_features(series: DataFrame) -> DataFrame:
    """Every feature of both modes on every row (features of the other mode are null)."""
    cols = {**_lag_columns(), **_rolling_columns()}
    return with_calendar(series.select("product", "mode", "ds", "y", *[c.alias(k) for k, c in cols.items()]))


def feature_table(series: DataFrame, mode: str) -> DataFrame:
    """The training feature table of one mode, columns in model order, as doubles."""
    names = WEEKLY_FEATURES if mode == "weekly" else MONTHLY_FEATURES
    feats = all_features(series.where(F.col("mode") == mode))
    return feats.select("product", "ds", "y", *[F.col(n).cast("double").alias(n) for n in names])


def next_step_columns(series: DataFrame) -> DataFrame:
    """Features of the period after each row, with that row's y standing in.

    Treating a row as the last known one, the appended period has
    lag_k = lag_(k-1) of the row, and a rolling frame of width k holds the
    row's k-1 most recent values plus the row's value again.
    """
    weekly = F.col("mode") == "weekly"
    cols: dict[str, F.Column] = {}
    for k in WEEKLY_LAGS:
        lag = F.col("y") if k == 1 else F.lag("y", k - 1, 0.0).over(in_order())
        cols[f"lag_{k}"] = lag if k in MONTHLY_LAGS else F.when(weekly, lag)
    for k in ROLLING:
        # The frame's k-1 most recent values, merged with the stand-in value y
        # by the pairwise variance update (stable, unlike E[x^2] - mean^2).
        frame = in_order().rowsBetween(-(k - 2), 0)
        c1 = F.count(F.lit(1)).over(frame)
        mean1 = F.avg("y").over(frame)
        m2 = F.var_pop("y").over(frame) * c1
        c = c1 + 1
        mean = (mean1 * c1 + F.col("y")) / c
        delta = F.col("y") - mean1
        std = F.sqrt((m2 + delta * delta * c1 / c) / c)
        use = ~weekly if k == 3 else weekly
        cols[f"rolling_mean_{k}"] = F.when(use, mean)
        cols[f"rolling_std_{k}"] = F.when(use, std)
    nxt = cal.next_label(F.col("ds"), F.col("mode"), 1)
    out = series.select("product", "mode", "ds", "y", nxt.alias("next_ds"),
                        *[c.alias(k) for k, c in cols.items()])
    return with_calendar(out, "next_ds")


def feature_array(mode_col: F.Column) -> F.Column:
    """The features of the row's mode as an array, in model order."""
    weekly = F.array(*[F.col(n).cast("double") for n in WEEKLY_FEATURES])
    monthly = F.array(*[F.col(n).cast("double") for n in MONTHLY_FEATURES])
    return F.when(mode_col == "weekly", weekly).otherwise(monthly)


def next_step_features(series: DataFrame) -> DataFrame:
    """Features of the first unknown period after each series (one row per product)."""
    is_last = F.lead("ds").over(in_order()).isNull()
    steps = next_step_columns(series).withColumn("_last", is_last).where(F.col("_last"))
    return steps.select("product", "mode", F.col("next_ds").alias("ds"),
                        feature_array(F.col("mode")).alias("features"))


def feature_positions(names: F.Column, value_names: list[str]) -> F.Column:
    """1-based positions of ``names`` among ``value_names`` (0 when unknown).

    Computed once per model on the small model table, not once per row.
    """
    keys = F.array(*[F.lit(k) for k in value_names])
    return F.transform(names, lambda n: F.array_position(keys, n).cast("int"))


def constant_positions(names: tuple[str, ...], value_names: list[str]) -> F.Column:
    """Positions of a fixed feature list, as a literal array."""
    return F.array(*[F.lit(value_names.index(n) + 1 if n in value_names else 0) for n in names])


STANDARD_LISTS = (WEEKLY_FEATURES, MONTHLY_FEATURES,
                  tuple(n for n in MONTHLY_FEATURES if n not in ("holiday_days", "work_days")))


def list_kind(names: F.Column) -> F.Column:
    """Index of ``names`` among the standard feature lists, or -1 (computed per model)."""
    kind = F.lit(-1)
    for i, lst in reversed(list(enumerate(STANDARD_LISTS))):
        kind = F.when(names == F.array(*[F.lit(n) for n in lst]), F.lit(i)).otherwise(kind)
    return kind


def with_named_vector(df: DataFrame, positions: str, values: dict[str, F.Column], out: str,
                      kind: str | None = None) -> DataFrame:
    """Add ``out``: the values at the 1-based ``positions`` (0 gives 0.0), non-finite values as 0.

    Rows whose model uses a standard feature list (``kind`` >= 0) get a plain
    array of columns, which compiles into the stage's generated code; other
    lists read the gathered values by position.  No per-row name lookup or
    map is built.
    """
    clean = {n: finite_or_zero(v.cast("double")) for n, v in values.items()}
    general = F.transform(positions, lambda i: F.when(i > 0, F.element_at(F.col("_vals"), i))
                          .otherwise(F.lit(0.0)))
    vector = general
    if kind is not None:
        for i, lst in reversed(list(enumerate(STANDARD_LISTS))):
            if all(n in clean for n in lst):
                vector = F.when(F.col(kind) == i, F.array(*[clean[n] for n in lst])).otherwise(vector)
    return (
        df.withColumn("_vals", F.when(F.col(kind) < 0, F.array(*clean.values())) if kind is not None
                      else F.array(*clean.values()))
        .withColumn(out, vector)
        .drop("_vals")
    )


VECTOR_NAMES = list(dict.fromkeys(list(WEEKLY_FEATURES) + list(MONTHLY_FEATURES)
                                  + list(CUSTOMER_FEATURES) + ["period_index"]))


def model_inputs(series: DataFrame, customer: DataFrame | None, models: DataFrame) -> DataFrame:
    """Score-ready vectors for every history period, in each model's feature order.

    ``models`` holds one row per (product, mode) with ``feature_cols``; the
    series is uncapped; ``period_index`` is the 0-based row index.  Pass
    ``customer`` only when some model names a customer feature; otherwise
    those features are 0 and the customer statistics are not computed.
    """
    feats = all_features(series).withColumn(
        "period_index", (F.row_number().over(in_order()) - 1).cast("double"))
    if customer is not None:
        feats = feats.join(customer.drop("mode"), ["product", "ds"], "left")
    else:
        feats = feats.withColumns({c: F.lit(0.0) for c in CUSTOMER_FEATURES})
    positioned = models.select(F.col("barcode").alias("product"), "mode",
                               feature_positions(F.col("feature_cols"), VECTOR_NAMES).alias("_pos"),
                               list_kind(F.col("feature_cols")).alias("_kind"))
    joined = feats.join(positioned, ["product", "mode"])
    values = {n: F.col(n) for n in VECTOR_NAMES}
    return with_named_vector(joined, "_pos", values, "features", kind="_kind").select(
        "product", "mode", "ds", "y", "features")


def forecast_calendar(series: DataFrame) -> DataFrame:
    """Future labels and their holiday counts, steps 1..24 weekly or 1..6 monthly."""
    last = series.groupBy("product").agg(F.any_value("mode").alias("mode"), F.max("ds").alias("last_ds"))
    steps = last.select("product", "mode", "last_ds",
                        F.explode(F.sequence(F.lit(1), cal.horizon(F.col("mode")))).alias("step"))
    ds = cal.next_label(F.col("last_ds"), F.col("mode"), F.col("step"))
    out = steps.select("product", "mode", F.col("step").cast("int").alias("step"), ds.alias("ds"))
    hol = cal.holiday_days(F.col("ds"), F.col("mode"))
    return out.withColumn("holiday_days", hol).withColumn(
        "work_days", cal.work_days(F.col("ds"), F.col("mode"), F.col("holiday_days")))
