"""The model table: one row per saved model version, plain data, no pickles.

Columns: model_id, barcode, mode, learner, feature_cols, use_log1p,
intercept, coef, n_periods, cv_rmse, trained_at.  Saving a model appends a
row; the current model of a (barcode, mode) is its latest row.  Writing the
store produces a new folder per run, so readers of an older version are
never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.feature_sets import (CUSTOMER_FEATURES, MONTHLY_FEATURES, MONTHLY_FEATURES_OLD,
                                    WEEKLY_FEATURES)

MODEL_COLUMNS = ("barcode", "mode", "model_id", "learner", "feature_cols", "use_log1p",
                 "intercept", "coef", "n_periods", "cv_rmse", "trained_at")

MODEL_SCHEMA = ("model_id long, barcode string, mode string, learner string, feature_cols array<string>, use_log1p boolean, "
                "intercept double, coef array<double>, n_periods int, cv_rmse double, trained_at timestamp_ntz")


def current_models(saved_models: DataFrame) -> DataFrame:
    """The latest model of every (barcode, mode): greatest trained_at, then model_id.

    Equivalent to saving the rows one by one in time order, each replacing
    the stored model of its key.  ``max_by`` reduces map-side.
    """
    others = [c for c in MODEL_COLUMNS if c not in ("barcode", "mode")]
    latest = F.max_by(F.struct(*others), F.struct("trained_at", "model_id")).alias("m")
    return (
        saved_models.groupBy("barcode", "mode").agg(latest)
        .select("barcode", "mode", *[F.col(f"m.{c}").alias(c) for c in others])
    )


def _names(names) -> F.Column:
    return F.array(*[F.lit(n) for n in names])


def inferred_features(mode: F.Column, n: F.Column) -> F.Column:
    """The feature list of a model that names none, from how many features it has.

    Weekly: 23 -> weekly features, 27 -> plus the customer features.  Monthly: 17 -> monthly, 15 -> the
    older set, 21 -> plus the customer features.  Any other count gets the mode's standard order.
    """
    weekly = F.when(n == 27, _names(WEEKLY_FEATURES + CUSTOMER_FEATURES)).otherwise(_names(WEEKLY_FEATURES))
    monthly = (F.when(n == 15, _names(MONTHLY_FEATURES_OLD))
               .when(n == 21, _names(MONTHLY_FEATURES + CUSTOMER_FEATURES))
               .otherwise(_names(MONTHLY_FEATURES)))
    return F.when(mode == "weekly", weekly).otherwise(monthly)


def model_defaults(models: DataFrame) -> DataFrame:
    """Fill missing metadata: the feature list from the coefficient count, a false log flag."""
    return models.withColumns({
        "defaulted": F.col("feature_cols").isNull() | F.col("use_log1p").isNull(),
        "feature_cols": F.coalesce(F.col("feature_cols"), inferred_features(F.col("mode"), F.size("coef"))),
        "use_log1p": F.coalesce(F.col("use_log1p"), F.lit(False)),
    })


def ensemble_versions(saved_ensembles: DataFrame) -> DataFrame:
    """All stored tree ensembles, keyed by product, with missing metadata filled in."""
    return saved_ensembles.withColumnRenamed("barcode", "product").withColumns({
        "feature_cols": F.coalesce(F.col("feature_cols"), inferred_features(F.col("mode"), F.col("n_features"))),
        "use_log1p": F.coalesce(F.col("use_log1p"), F.lit(False)),
    })


def latest_ensembles(saved_ensembles: DataFrame) -> DataFrame:
    """The ensemble of every product and mode trained last; of several, the one with the larger model_id."""
    versions = ensemble_versions(saved_ensembles)
    others = [c for c in versions.columns if c not in ("product", "mode")]
    latest = F.max_by(F.struct(*others), F.struct("trained_at", "model_id")).alias("m")
    return versions.groupBy("product", "mode").agg(latest).select("product", "mode", "m.*")


def list_models(saved_models: DataFrame, mode: str | None = None) -> DataFrame:
    """Distinct products with at least one saved model (in ``mode`` if given)."""
    df = saved_models if mode is None else saved_models.where(F.col("mode") == mode)
    return df.select(F.col("barcode").alias("product")).distinct()


def models_due(models: DataFrame, as_of: str, age_days: int = 30) -> DataFrame:
    """Current models trained ``age_days`` or more before ``as_of``."""
    due = F.col("trained_at") + F.make_dt_interval(F.lit(age_days)) <= F.lit(as_of).cast("timestamp_ntz")
    return models.where(due).select("barcode", "mode", "trained_at")


def upsert_models(store: DataFrame, new_models: DataFrame) -> DataFrame:
    """Append newly trained models to the store.

    New ids continue after the largest stored id (one scalar aggregate) and
    are made unique per row without any global ordering, so the append is
    fully parallel.  As the new rows carry the latest ``trained_at`` they
    become the current model of their key; older versions stay in the store.
    """
    max_id = store.agg(F.max("model_id")).first()[0] or 0
    numbered = new_models.withColumn(
        "model_id", F.lit(max_id + 1) + F.monotonically_increasing_id())
    return store.select(*MODEL_COLUMNS).unionByName(numbered.select(*MODEL_COLUMNS))
