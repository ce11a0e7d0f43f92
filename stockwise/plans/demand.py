"""Demand series and feature jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import corrections, customers, features, profiles, series
from stockwise.plans.common import Context, uses_customer_features
from stockwise.session import Tables, new_output_path, write_parquet

# The whole history, a year, a season, and days that no month or week begins with.
PROFILE_RANGES = (("2020-01-01", "2025-12-31"), ("2025-01-01", "2025-12-31"), ("2025-10-03", "2025-12-31"), ("2023-11-24", "2024-02-06"))


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly shipped quantity per product, weeks with shipments only."""
    return series.fixed_mode_totals(Tables(spark, data_dir).shipment_rows, "weekly")


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shipped quantity per product, months with shipments only."""
    return series.fixed_mode_totals(Tables(spark, data_dir).shipment_rows, "monthly")


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free demand series of every product in its assigned mode."""
    return Context(spark, data_dir).series


def outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper outlier cap of every series."""
    return series.outlier_caps(Context(spark, data_dir).series)


def approx_outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier caps from approximate quartiles."""
    return series.approx_outlier_caps(Context(spark, data_dir).series)


def log_transform_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, whether to model log demand, decided on the capped series."""
    return series.log_transform_flags(series.capped_series(Context(spark, data_dir).series))


def history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 53 weeks or 13 months of every series."""
    return series.history_tail(Context(spark, data_dir).series)


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-months restated by rows that arrived after the month closed."""
    return series.late_row_restatements(Tables(spark, data_dir).shipment_rows)


def corrected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand counting every shipment line once, at its latest correction, beside the demand as reported."""
    return corrections.corrected_demand(Tables(spark, data_dir).shipment_rows)


def date_range_profile(spark: SparkSession, data_dir: str, ranges: Sequence[tuple[str, str]] = PROFILE_RANGES,
                       summaries_path: str | None = None) -> DataFrame:
    """Customers and order sizes of every product for ranges of days.

    The daily summaries are stored, and every range is answered from them alone.  With the path of
    summaries stored earlier, the shipments aren't read.
    """
    if summaries_path is None:
        daily = profiles.daily_summaries(Tables(spark, data_dir).shipment_rows)
        summaries = write_parquet(daily, new_output_path(spark, "daily-summaries"))
    else:
        summaries = spark.read.parquet(summaries_path)
    return profiles.range_profile(summaries, ranges)


def period_workdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday and working days of every period label."""
    return features.period_workdays(Context(spark, data_dir).series)


def weekly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every weekly label."""
    return features.weekly_calendar(Context(spark, data_dir).series)


def monthly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every monthly label."""
    return features.monthly_calendar(Context(spark, data_dir).series)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged demand on every series row."""
    return features.lag_features(Context(spark, data_dir).series)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling means and standard deviations on every series row."""
    return features.rolling_features(Context(spark, data_dir).series)


def _feature_job(spark, data_dir, mode, capped):
    s = Context(spark, data_dir).series
    if capped:
        s = series.capped_series(s)
    return features.feature_table(s, mode)


def weekly_features(spark: SparkSession, data_dir: str, capped: bool = True) -> DataFrame:
    """The 23-column weekly training feature table."""
    return _feature_job(spark, data_dir, "weekly", capped)


def monthly_features(spark: SparkSession, data_dir: str, capped: bool = True) -> DataFrame:
    """The 17-column monthly training feature table."""
    return _feature_job(spark, data_dir, "monthly", capped)


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the first unknown period after each series."""
    return features.next_step_features(Context(spark, data_dir).series)


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future labels with holiday counts for six months of steps."""
    return features.forecast_calendar(Context(spark, data_dir).series)


def customer_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-customer count and top-customer share per product and period."""
    ctx = Context(spark, data_dir)
    return customers.customer_period_stats(ctx.t.shipment_rows, ctx.lists)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four customer features on every series row."""
    ctx = Context(spark, data_dir)
    stats = customers.customer_period_stats(ctx.t.shipment_rows, ctx.lists)
    return customers.customer_features(ctx.series, stats)


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct known customers per product and period."""
    ctx = Context(spark, data_dir)
    return customers.approx_customer_counts(ctx.t.shipment_rows, ctx.lists)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-ready vectors over the history of products with a current ridge model."""
    ctx = Context(spark, data_dir)
    models = ridge_models(ctx)
    s = ctx.series.join(ctx.assigned, ["product", "mode"], "left_semi")
    cust = None
    if uses_customer_features(models):
        stats = customers.customer_period_stats(ctx.t.shipment_rows, ctx.lists)
        cust = customers.customer_features(ctx.series, stats)
    return features.model_inputs(s, cust, models).drop("y")


def ridge_models(ctx: Context) -> DataFrame:
    """Current ridge models of active products in their assigned mode."""
    m = ctx.current_models.where(F.col("learner") == "ridge")
    return m.join(ctx.assigned.withColumnRenamed("product", "barcode"), ["barcode", "mode"], "left_semi")
