"""Forecast accuracy aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def accuracy_aggregates(pred: str = "yhat", actual: str = "y") -> list[Column]:
    """RMSE, MAE and sMAPE of a group of (prediction, actual) pairs.

    sMAPE = 100 * mean(2|p - y| / (|y| + |p|)), leaving out pairs where both
    are 0; it is 0 when every pair is left out.  Empty groups give nulls.
    """
    p, y = F.col(pred), F.col(actual)
    err = p - y
    both_zero = (y == 0) & (p == 0)
    ratio = F.when(~both_zero, F.lit(2.0) * F.abs(err) / (F.abs(y) + F.abs(p)))
    n = F.count(F.lit(1))
    return [
        n.cast("int").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(n > 0, F.lit(100.0) * F.coalesce(F.avg(ratio), F.lit(0.0))).alias("smape"),
    ]
