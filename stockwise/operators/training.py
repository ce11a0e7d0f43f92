"""Training jobs: one model per product, fitted in parallel tasks.

Each product becomes one row holding its training matrix (one row per
period, so bounded by the calendar span, not by shipment volume).  Rows are
spread over tasks with an explicit repartition, because adaptive execution
would otherwise merge these small but CPU-heavy partitions, and each task
solves its products' normal equations.  A product whose fit fails
becomes a row with an error instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.feature_sets import features_for
from stockwise.operators import learners as L
from stockwise.operators.features import all_features, feature_array


def training_rows(capped: DataFrame, flags: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product: mode, log flag and its capped feature matrix in model order.

    ``capped`` is the capped series, ``flags`` the log decision and
    ``products`` the (product, mode) pairs to train.
    """
    rows = all_features(capped.join(products.select("product", "mode"), ["product", "mode"], "left_semi")).select(
        "product", "mode", "ds", "y", feature_array(F.col("mode")).alias("x"))
    grouped = rows.groupBy("product", "mode").agg(
        F.sort_array(F.collect_list(F.struct("ds", "y", "x"))).alias("r"))
    return (
        grouped.join(flags.select("product", "use_log1p"), "product", "left")
        .select("product", "mode", F.coalesce("use_log1p", F.lit(False)).alias("use_log1p"),
                F.col("r.ds").alias("ds"), F.col("r.y").alias("y"), F.col("r.x").alias("x"))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread work over the session's shuffle partitions, by product unless other keys are named."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *(keys or ("product",)))


def _target(y: np.ndarray, use_log: bool) -> np.ndarray:
    return np.log1p(np.maximum(y, 0.0)) if use_log else y


def _inverse(p: np.ndarray, use_log: bool) -> np.ndarray:
    out = np.expm1(p) if use_log else p
    return np.maximum(np.nan_to_num(out, nan=0.0), 0.0)


def _matrix(x) -> np.ndarray:
    X = np.array([np.asarray(r, dtype=float) for r in x])
    return np.where(np.isfinite(X), X, 0.0)


def _batches(fn, columns):
    def run(batches):
        with np.errstate(all="ignore"):
            for pdf in batches:
                out = [fn(rec) for rec in pdf.to_dict("records")]
                yield pd.DataFrame(out, columns=columns)
    return run


RIDGE_SCHEMA = ("product string, mode string, feature_cols array<string>, use_log1p boolean, "
                "intercept double, coef array<double>, n_periods int, error string")


def _fit_ridge(rec):
    try:
        X, y = _matrix(rec["x"]), np.asarray(rec["y"], dtype=float)
        intercept, coef = L.ridge_fit(X, _target(y, rec["use_log1p"]))
        return (rec["product"], rec["mode"], list(features_for(rec["mode"])), bool(rec["use_log1p"]),
                float(intercept), [float(c) for c in coef], len(y), None)
    except Exception as exc:
        return (rec["product"], rec["mode"], None, bool(rec["use_log1p"]), None, None, len(rec["y"]),
                f"{type(exc).__name__}: {exc}")


def train_ridge(rows: DataFrame) -> DataFrame:
    """Ridge regression per product on its (capped) feature matrix."""
    cols = [c.split()[0] for c in RIDGE_SCHEMA.split(", ")]
    return spread(rows).mapInPandas(_batches(_fit_ridge, cols), RIDGE_SCHEMA)


# Penalties tried where none are named.
PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)

TUNED_SCHEMA = ("product string, mode string, penalty double, n_folds int, cv_rmse double, chosen boolean, "
                "feature_cols array<string>, use_log1p boolean, intercept double, coef array<double>, n_periods int")


def penalty_scores(X: np.ndarray, y: np.ndarray, n_train: list[int], penalties: list[float]) -> np.ndarray:
    """Mean RMSE over the folds for each penalty.

    A fold trains on its first rows and is tested on the next ones, as many as lie between one fold and
    the next.  Its training rows are summed up once, and every penalty is solved from the sums.
    """
    size = n_train[1] - n_train[0]
    errors = np.empty((len(n_train), len(penalties)))
    for i, n in enumerate(n_train):
        sums = L.ridge_sums(X[:n], y[:n])
        for j, penalty in enumerate(penalties):
            intercept, coef = L.ridge_solve(sums, penalty)
            errors[i, j] = np.sqrt(np.mean((intercept + X[n:n + size] @ coef - y[n:n + size]) ** 2))
    return errors.mean(axis=0)


def choose_penalty(scores: np.ndarray) -> int:
    """Position of the largest penalty that scores as well as the best one; penalties ascend."""
    return int(np.flatnonzero(scores <= 1.000001 * scores.min() + 1e-9)[-1])


def tune_ridge(rows: DataFrame, folds: DataFrame, penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Score ridge penalties per product on later periods, and refit the chosen one on all rows.

    ``rows`` has a training matrix per product, ``folds`` its validation folds.  The result has a row
    per product and penalty; the chosen penalty's row holds the refitted model.  Products without
    folds have no rows.
    """
    tried = sorted({float(p) for p in penalties})
    starts = folds.groupBy("product").agg(F.array_sort(F.collect_list("n_train")).alias("n_train"))
    columns = [c.split()[0] for c in TUNED_SCHEMA.split(", ")]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for product, mode, use_log, x, y, n_train in batch.itertuples(index=False):
                X, target = _matrix(x), _target(np.asarray(y, dtype=float), use_log)
                scores = penalty_scores(X, target, list(n_train), tried)
                best = choose_penalty(scores)
                intercept, coef = L.ridge_fit(X, target, tried[best])
                model = (list(features_for(mode)), bool(use_log), intercept, coef.tolist(), len(target))
                out += [(product, mode, penalty, len(n_train), float(scores[i]), i == best, *(model if i == best else (None,) * 5))
                        for i, penalty in enumerate(tried)]
            yield pd.DataFrame(out, columns=columns).astype({"n_periods": "Int32"})

    return (spread(rows.join(starts, "product").select("product", "mode", "use_log1p", "x", "y", "n_train"))
            .mapInPandas(score, TUNED_SCHEMA))


def cv_folds(series: DataFrame) -> DataFrame:
    """Expanding-window folds per series: k = min(4, max(2, n // d)), s = n // (k + 1)."""
    per = series.groupBy("product").agg(F.any_value("mode").alias("mode"),
                                        F.sort_array(F.collect_list("ds")).alias("dss"))
    n = F.size("dss")
    d = F.when(F.col("mode") == "weekly", F.lit(20)).otherwise(F.lit(12))
    k = F.least(F.lit(4), F.greatest(F.lit(2), F.floor(n / d).cast("int")))
    withk = per.withColumn("k", k).withColumn("s", F.floor(n / (F.col("k") + 1)).cast("int"))
    folds = withk.where(F.col("s") > 0).select(
        "product", "mode", "dss", "k", "s", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("fold"))
    first = F.size("dss") - (F.col("k") - F.col("fold")) * F.col("s")
    return folds.select(
        "product", "mode", F.col("fold").cast("int").alias("fold"), first.cast("int").alias("n_train"),
        F.element_at("dss", first + 1).alias("test_first_ds"),
        F.element_at("dss", first + F.col("s")).alias("test_last_ds"))


MIN_TRAIN = {"weekly": 16, "monthly": 12}
MIN_EVAL = {"weekly": 8, "monthly": 6}


def most_tested(requested: int = 12) -> int:
    """The largest number of periods that ``backtest_split`` tests of any series."""
    return max(int(requested), *MIN_EVAL.values())


def backtest_split(series: DataFrame, requested: int = 12) -> DataFrame:
    """How many final periods a walk-forward backtest tests, or why it cannot."""
    per = series.groupBy("product").agg(F.any_value("mode").alias("mode"),
                                        F.sort_array(F.collect_list("ds")).alias("dss"))
    n = F.size("dss")
    weekly = F.col("mode") == "weekly"
    min_train = F.when(weekly, F.lit(MIN_TRAIN["weekly"])).otherwise(F.lit(MIN_TRAIN["monthly"]))
    min_eval = F.when(weekly, F.lit(MIN_EVAL["weekly"])).otherwise(F.lit(MIN_EVAL["monthly"]))
    t0 = F.lit(int(requested))
    t1 = F.when(n - min_train >= min_eval, F.greatest(t0, min_eval)).otherwise(t0)
    t = F.least(t1, n - min_train)
    too_short = n < min_train + 2
    error = (F.when(too_short, F.format_string("series has %d periods; at least %d are needed", n, min_train + 2))
             .when(t <= 0, F.lit("no periods left to test")))
    return per.select(
        "product", "mode", n.cast("int").alias("n"),
        F.when(error.isNull(), t).cast("int").alias("n_test"),
        F.when(error.isNull(), F.element_at("dss", n - t + 1)).alias("first_test_ds"),
        error.alias("error"))
