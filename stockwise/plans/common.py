"""Building blocks shared by the jobs: the standard derived tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise import AS_OF_DEFAULT
from stockwise.operators import catalog, series
from stockwise.session import Tables, bound_batches
from stockwise.sources import key_lists as kl
from stockwise.sources import model_store
from stockwise.sources.stock import current_stock


# Derived tables that depend on an input table; on others, all may.
DEPENDENT = {"saved_models": {"models"}, "stock_counts": {"stock"},
             "shipment_rows": {"catalog", "active", "assigned", "series", "active_series", "valid"}}


class Context:
    """Derived tables of one data folder, each defined once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT):
        # A product's row holds its history or its models; ten thousand of them would fill a worker's memory.
        bound_batches(spark)
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.as_of = as_of
        self._memo: dict[str, DataFrame] = {}

    def replaced(self, as_of: str | None = None, **tables: DataFrame) -> Context:
        """The same context at another time or over other input tables; derived tables that depend on neither are kept."""
        other = Context(self.spark, self.t.data_dir, as_of or self.as_of)
        other.t = self.t.replaced(**tables)
        stale = {"stock"}.union(*(DEPENDENT.get(name, set(self._memo)) for name in tables))
        other._memo = {key: df for key, df in self._memo.items() if key not in stale}
        return other

    def given(self, **derived: DataFrame) -> Context:
        """Take over derived tables (``catalog``, ``series``) as they are given, for all later uses; they are checkpointed."""
        self._memo.update({key: df.checkpoint(eager=True) for key, df in derived.items()})
        return self

    def _get(self, key, build, materialize: bool = False):
        """Define a derived table once; ``materialize`` checkpoints it to the shared folder.

        Tables derived from a full pass over the shipment log (the catalogue,
        the series) are reused by several branches of a job; checkpointing
        them means the log is scanned once per job and the lineage is cut.
        """
        if key not in self._memo:
            df = build()
            self._memo[key] = df.checkpoint(eager=True) if materialize else df
        return self._memo[key]

    @property
    def lists(self) -> DataFrame:
        return self._get("lists", lambda: kl.read_key_lists(self.t.list_files))

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: catalog.product_catalog(self.t.shipment_rows), materialize=True)

    @property
    def active(self) -> DataFrame:
        return self._get("active", lambda: catalog.active_products(self.catalog, self.lists))

    @property
    def assigned(self) -> DataFrame:
        return self._get("assigned", lambda: catalog.assign_mode(self.active, self.lists))

    @property
    def series(self) -> DataFrame:
        return self._get("series", lambda: series.demand_series(self.t.shipment_rows, self.lists),
                         materialize=True)

    @property
    def active_series(self) -> DataFrame:
        """Series of active products only (exact key match)."""
        return self._get("active_series", lambda: self.series.join(
            self.active, "product", "left_semi"))

    @property
    def stock(self) -> DataFrame:
        return self._get("stock", lambda: current_stock(self.t.stock_counts, self.as_of))

    @property
    def current_models(self) -> DataFrame:
        return self._get("models", lambda: model_store.model_defaults(
            model_store.current_models(self.t.saved_models)), materialize=True)

    @property
    def valid(self) -> DataFrame:
        from stockwise.sources.shipments import valid_shipments
        return self._get("valid", lambda: valid_shipments(self.t.shipment_rows))


def models_of(ctx: Context, learner: str, products: DataFrame | None = None) -> DataFrame:
    """Current models of one learner for products in their mode (default: assigned products)."""
    from pyspark.sql import functions as F
    products = ctx.assigned if products is None else products
    m = ctx.current_models.where(F.col("learner") == learner).withColumnRenamed("barcode", "product")
    return m.join(products.select("product", "mode"), ["product", "mode"], "left_semi")


def uses_customer_features(models: DataFrame) -> bool:
    """Whether any model names a customer feature (a check on the small model table)."""
    from pyspark.sql import functions as F
    from stockwise.feature_sets import CUSTOMER_FEATURES
    named = F.exists("feature_cols", lambda n: n.isin(*CUSTOMER_FEATURES))
    return models.where(named).limit(1).count() > 0


def customer_inputs(ctx: Context, models: DataFrame, series: DataFrame) -> DataFrame | None:
    """Customer features of the series where some model names them, else None."""
    from stockwise.operators import customers
    if not uses_customer_features(models):
        return None
    return customers.customer_features(series, customers.customer_period_stats(ctx.t.shipment_rows, ctx.lists))


def forecasts(ctx: Context, products: DataFrame | None = None, months: int = 6) -> DataFrame:
    """Per-step forecasts of ridge and trend models for products in their mode."""
    from stockwise.operators import forecast as fc
    products = ctx.assigned if products is None else products
    ridge = models_of(ctx, "ridge", products)
    trend = models_of(ctx, "trend", products)
    s = ctx.series.join(products.select("product", "mode"), ["product", "mode"], "left_semi")
    linear = fc.linear_forecast(s, ridge, months, customer_inputs(ctx, ridge, s))
    lines = fc.trend_forecast(s, trend, months).drop("period_index")
    return linear.unionByName(lines)


def consumption(ctx: Context, products: DataFrame | None = None, months: int = 6) -> DataFrame:
    """c1 and c(months) per product; no current model means zero."""
    from stockwise.operators import forecast as fc
    products = ctx.assigned if products is None else products
    models = ctx.current_models.withColumnRenamed("barcode", "product").join(
        products.select("product", "mode"), ["product", "mode"], "left_semi")
    return fc.consumption(products, forecasts(ctx, products, months), models, months)
