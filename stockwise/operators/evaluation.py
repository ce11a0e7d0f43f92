"""Walk-forward backtests and accuracy reports.

Every test period's features depend only on actual history, so they are
all built at once with window functions (the features of period t are the
next-step features of period t-1); each product is then fitted once on its
training part and scored on its test periods in a single grouped task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.feature_sets import CUSTOMER_FEATURES, MONTHLY_FEATURES, WEEKLY_FEATURES
from stockwise.functions.metrics import accuracy_aggregates
from stockwise.operators import learners as L
from stockwise.operators.features import (VECTOR_NAMES, all_features, constant_positions, feature_positions,
                                          list_kind, next_step_columns, with_named_vector)
from stockwise.operators.training import _inverse, _matrix, _target, spread

_NAMES = VECTOR_NAMES


def _standard_list(mode: F.Column) -> F.Column:
    return F.when(mode == "weekly", F.array(*[F.lit(n) for n in WEEKLY_FEATURES])).otherwise(
        F.array(*[F.lit(n) for n in MONTHLY_FEATURES]))


def backtest_inputs(series: DataFrame, split: DataFrame, models: DataFrame,
                    customer: DataFrame | None = None) -> DataFrame:
    """One row per product with a valid split: training and prediction matrices.

    ``models`` holds current models (product, mode, learner, feature_cols,
    use_log1p); products without one are fitted by ridge on the mode's
    standard feature list.
    """
    idx = F.row_number().over(Window.partitionBy("product").orderBy("ds")) - 1
    feats = all_features(series).withColumn("period_index", idx.cast("double"))
    nxt = next_step_columns(series)
    cust_cols = list(CUSTOMER_FEATURES)
    if customer is not None:
        feats = feats.join(customer.drop("mode"), ["product", "ds"], "left")
        nxt = nxt.join(customer.drop("mode"), ["product", "ds"], "left")
    else:
        for c in cust_cols:
            feats = feats.withColumn(c, F.lit(0.0))
            nxt = nxt.withColumn(c, F.lit(0.0))
    pred_cols = [c for c in _NAMES if c != "period_index"]
    nxt = nxt.select("product", F.col("next_ds").alias("ds"), *[F.col(c).alias(f"p_{c}") for c in pred_cols])
    m = models.select("product", "mode", "learner", F.col("feature_cols").alias("m_features"),
                      F.col("use_log1p").alias("m_log"),
                      feature_positions(F.col("feature_cols"), _NAMES).alias("m_pos"),
                      list_kind(F.col("feature_cols")).alias("m_kind"))
    ok_split = split.where(F.col("error").isNull()).select("product", "n_test")
    standard_pos = F.when(F.col("mode") == "weekly", constant_positions(WEEKLY_FEATURES, _NAMES)).otherwise(
        constant_positions(MONTHLY_FEATURES, _NAMES))
    rows = (
        feats.join(ok_split, "product")
        .join(nxt, ["product", "ds"], "left")
        .join(m, ["product", "mode"], "left")
        .withColumn("feature_cols", F.coalesce("m_features", _standard_list(F.col("mode"))))
        .withColumn("_pos", F.coalesce("m_pos", standard_pos))
        .withColumn("_kind", F.coalesce("m_kind", F.when(F.col("mode") == "weekly", F.lit(0)).otherwise(F.lit(1))))
    )
    rows = with_named_vector(rows, "_pos", {n: F.col(n) for n in _NAMES}, "xt", kind="_kind")
    rows = with_named_vector(
        rows, "_pos", {n: (F.col("period_index") if n == "period_index" else F.col(f"p_{n}")) for n in _NAMES},
        "xp", kind="_kind")
    per_row = rows.select("product", "mode", "n_test", "learner", "feature_cols", "m_log",
                          F.struct("ds", "y", "xt", "xp").alias("r"))
    return per_row.groupBy("product", "mode").agg(
        F.any_value("n_test").alias("n_test"), F.any_value("learner").alias("learner"),
        F.any_value("feature_cols").alias("feature_cols"), F.any_value("m_log").alias("m_log"),
        F.sort_array(F.collect_list("r")).alias("r"),
    ).select("product", "mode", "n_test", "learner", "feature_cols", "m_log",
             F.col("r.ds").alias("ds"), F.col("r.y").alias("y"),
             F.col("r.xt").alias("xt"), F.col("r.xp").alias("xp"))


def sample_skewness_flag(y: np.ndarray) -> bool:
    """The log decision on raw values: n >= 12, no negatives, max >= 10, sample skewness > 1."""
    n = len(y)
    if n < 12 or y.min() < 0 or y.max() < 10 or y.max() == y.min():
        return False
    d = y - y.mean()
    m2, m3 = np.mean(d ** 2), np.mean(d ** 3)
    g = m3 / m2 ** 1.5
    return bool(g * np.sqrt(n * (n - 1)) / (n - 2) > 1)


def _prepare(rec):
    t = int(rec["n_test"])
    y = np.asarray(rec["y"], dtype=float)
    train_end = len(y) - t
    learner = rec["learner"] or "ridge"
    if rec["learner"] is not None:
        use_log = bool(rec["m_log"]) if rec["m_log"] is not None else False
    else:
        use_log = sample_skewness_flag(y[:train_end])
    return {"rec": rec, "y": y, "train_end": train_end, "learner": learner, "use_log": use_log,
            "Xt": _matrix(rec["xt"]), "Xp": _matrix(rec["xp"]), "target": _target(y[:train_end], use_log)}


def _linear_raw(job):
    Xt, Xp, e, target = job["Xt"], job["Xp"], job["train_end"], job["target"]
    if job["learner"] == "ridge":
        intercept, coef = L.ridge_fit(Xt[:e], target)
        return intercept + Xp[e:] @ coef
    A = np.column_stack([np.ones(e), Xt[:e]])
    sol = np.linalg.lstsq(A, target, rcond=None)[0]
    return sol[0] + Xp[e:] @ sol[1:]


def _rows_of(job, raw):
    rec, e = job["rec"], job["train_end"]
    yhat = _inverse(raw, job["use_log"])
    return [(rec["product"], rec["mode"], ds, float(a), float(p), job["use_log"], None)
            for ds, a, p in zip(rec["ds"][e:], job["y"][e:], yhat)]


def _error_row(rec, exc):
    return [(rec["product"], rec["mode"], None, None, None, None, f"{type(exc).__name__}: {exc}")]


BACKTEST_COLUMNS = ("product", "mode", "ds", "actual", "yhat", "use_log1p", "error")
BACKTEST_SCHEMA = "product string, mode string, ds date, actual double, yhat double, use_log1p boolean, error string"
# Products turned into Python objects at a time.
CHUNK = 64


def _backtest_batches(batches):
    with np.errstate(all="ignore"):
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                rows = []
                for rec in batch.iloc[at:at + CHUNK].to_dict("records"):
                    try:
                        job = _prepare(rec)
                        rows += _rows_of(job, _linear_raw(job))
                    except Exception as exc:
                        rows += _error_row(rec, exc)
                yield pd.DataFrame(rows, columns=BACKTEST_COLUMNS)


def run_backtests(inputs: DataFrame) -> DataFrame:
    """Fit once per product on its training part and predict each test period one step ahead.

    Rows with an error describe a product whose fit failed.
    """
    return spread(inputs).mapInPandas(_backtest_batches, BACKTEST_SCHEMA)


def evaluation_report(selected: DataFrame, split: DataFrame, results: DataFrame, models: DataFrame) -> DataFrame:
    """One row per selected product: sizes, accuracy, log flag, model found, error."""
    ok = results.where(F.col("error").isNull())
    metrics = ok.groupBy("product").agg(
        *[c for c in accuracy_aggregates("yhat", "actual") if True],
        F.any_value("use_log1p").alias("use_log1p"))
    fit_errors = results.where(F.col("error").isNotNull()).select("product", F.col("error").alias("fit_error"))
    found = models.select("product", "mode").distinct().withColumn("model_found", F.lit(True))
    df = (
        selected.select("product", "mode")
        .join(split.select("product", "n", "n_test", F.col("error").alias("split_error")), "product", "left")
        .join(metrics.withColumnRenamed("n", "n_scored"), "product", "left")
        .join(fit_errors, "product", "left")
        .join(found, ["product", "mode"], "left")
    )
    error = F.coalesce("split_error", "fit_error",
                       F.when(F.col("n").isNull(), F.lit("product has no demand series")))
    failed = error.isNotNull()
    return df.select(
        "product", "mode",
        F.when(failed, 0).otherwise(F.col("n") - F.col("n_test")).cast("int").alias("n_train"),
        F.when(failed, 0).otherwise(F.col("n_test")).cast("int").alias("n_test"),
        F.when(~failed, F.col("rmse")).alias("rmse"),
        F.when(~failed, F.col("mae")).alias("mae"),
        F.when(~failed, F.col("smape")).alias("smape"),
        F.when(~failed, F.col("use_log1p")).alias("use_log1p"),
        F.coalesce("model_found", F.lit(False)).alias("model_found"),
        error.alias("error"))


def evaluation_summary(report: DataFrame) -> DataFrame:
    """Per mode: totals, successes, failures and unweighted mean accuracy of the successes."""
    ok = F.col("error").isNull()
    return report.groupBy("mode").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("ok"), F.count_if(~ok).alias("failed"),
        F.avg(F.when(ok, F.col("rmse"))).alias("mean_rmse"),
        F.avg(F.when(ok, F.col("mae"))).alias("mean_mae"),
        F.avg(F.when(ok, F.col("smape"))).alias("mean_smape"))


def best_forecasts(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` successful products with the lowest sMAPE, plus every failure with a null rank."""
    ok = report.where(F.col("error").isNull())
    top = ok.orderBy(F.asc("smape"), F.asc("product")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("smape"), F.asc("product"))))
    failed = report.where(F.col("error").isNotNull()).withColumn("rank", F.lit(None).cast("int"))
    cols = ["product", "mode", "smape", "rank", "error"]
    return ranked.select(*cols).withColumn("rank", F.col("rank").cast("int")).unionByName(failed.select(*cols))
