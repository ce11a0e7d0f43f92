"""Every job with a reference query returns exactly that query's rows at sf0.01."""

from __future__ import annotations

import pytest

from stockwise.plans import (alerting, alerting_sql, catalog, catalog_sql, demand, demand_sql, forecasting,
                             forecasting_sql, sources, sources_sql, training, training_sql)
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("clean_shipments", sources.clean_shipments, sources_sql.CLEAN_SHIPMENTS),
    ("load_db_shipments", sources.load_db_shipments, sources_sql.LOAD_DB_SHIPMENTS),
    ("load_shipment_export", sources.load_shipment_export, sources_sql.LOAD_SHIPMENT_EXPORT),
    ("resolve_column_roles", sources.resolve_column_roles, sources_sql.RESOLVE_COLUMN_ROLES),
    ("current_stock", sources.current_stock, sources_sql.CURRENT_STOCK),
    ("load_bom_parts", sources.load_bom_parts, sources_sql.LOAD_BOM_PARTS),
    ("source_intake", sources.source_intake, sources_sql.SOURCE_INTAKE),
    ("product_catalog", catalog.product_catalog, catalog_sql.PRODUCT_CATALOG),
    ("read_key_lists", catalog.read_key_lists, catalog_sql.READ_KEY_LISTS),
    ("active_products", catalog.active_products, catalog_sql.ACTIVE_PRODUCTS),
    ("assign_mode", catalog.assign_mode, catalog_sql.ASSIGN_MODE),
    ("search_products", catalog.search_products, catalog_sql.SEARCH_PRODUCTS),
    ("managed_catalog", catalog.managed_catalog, catalog_sql.MANAGED_CATALOG),
    ("top_products", catalog.top_products, catalog_sql.TOP_PRODUCTS),
    ("shipped_inventory", catalog.shipped_inventory, catalog_sql.SHIPPED_INVENTORY),
    ("dataset_status", catalog.dataset_status, catalog_sql.DATASET_STATUS),
    ("list_models", catalog.list_models, catalog_sql.LIST_MODELS),
    ("model_coverage", catalog.model_coverage, catalog_sql.MODEL_COVERAGE),
    ("models_due", catalog.models_due, catalog_sql.MODELS_DUE),
    ("current_models", catalog.current_models, catalog_sql.CURRENT_MODELS_TABLE),
    ("model_defaults", catalog.model_defaults, catalog_sql.MODEL_DEFAULTS),
    ("weekly_demand", demand.weekly_demand, demand_sql.WEEKLY_DEMAND),
    ("monthly_demand", demand.monthly_demand, demand_sql.MONTHLY_DEMAND),
    ("demand_series", demand.demand_series, demand_sql.DEMAND_SERIES),
    ("outlier_caps", demand.outlier_caps, demand_sql.OUTLIER_CAPS),
    ("log_transform_flags", demand.log_transform_flags, demand_sql.LOG_TRANSFORM_FLAGS),
    ("history_tail", demand.history_tail, demand_sql.HISTORY_TAIL),
    ("late_row_restatements", demand.late_row_restatements, demand_sql.LATE_ROW_RESTATEMENTS),
    ("corrected_demand", demand.corrected_demand, demand_sql.CORRECTED_DEMAND),
    ("period_workdays", demand.period_workdays, demand_sql.PERIOD_WORKDAYS),
    ("weekly_calendar", demand.weekly_calendar, demand_sql.WEEKLY_CALENDAR),
    ("monthly_calendar", demand.monthly_calendar, demand_sql.MONTHLY_CALENDAR),
    ("lag_features", demand.lag_features, demand_sql.LAG_FEATURES),
    ("rolling_features", demand.rolling_features, demand_sql.ROLLING_FEATURES),
    ("weekly_features", demand.weekly_features, demand_sql.WEEKLY_FEATURES),
    ("monthly_features", demand.monthly_features, demand_sql.MONTHLY_FEATURES),
    ("customer_period_stats", demand.customer_period_stats, demand_sql.CUSTOMER_PERIOD_STATS),
    ("customer_features", demand.customer_features, demand_sql.CUSTOMER_FEATURES),
    ("forecast_calendar", demand.forecast_calendar, demand_sql.FORECAST_CALENDAR),
    ("resolve_bom", forecasting.resolve_bom, forecasting_sql.RESOLVE_BOM),
    ("route_bom", forecasting.route_bom, forecasting_sql.ROUTE_BOM),
    ("products_without_bom", forecasting.products_without_bom, forecasting_sql.PRODUCTS_WITHOUT_BOM),
    ("cv_folds", training.cv_folds, training_sql.CV_FOLDS),
    ("backtest_split", training.backtest_split, training_sql.BACKTEST_SPLIT),
    ("future_forecast", forecasting.future_forecast, forecasting_sql.FUTURE_FORECAST),
    ("trend_forecast", forecasting.trend_forecast, forecasting_sql.TREND_FORECAST),
    ("consumption_forecast", forecasting.consumption_forecast, forecasting_sql.CONSUMPTION_FORECAST),
    ("product_cover", forecasting.product_cover, forecasting_sql.PRODUCT_COVER),
    ("low_stock_products", forecasting.low_stock_products, forecasting_sql.LOW_STOCK_PRODUCTS),
    ("parts_depletion", forecasting.parts_depletion, forecasting_sql.PARTS_DEPLETION),
    ("parts_alerts", forecasting.parts_alerts, forecasting_sql.PARTS_ALERTS),
    ("stock_status_report", forecasting.stock_status_report, forecasting_sql.STOCK_STATUS_REPORT),
    ("next_step_features", demand.next_step_features, forecasting_sql.NEXT_STEP_FEATURES),
    ("alert_level", forecasting.alert_level, alerting_sql.ALERT_LEVEL),
    ("alert_transition", alerting.alert_transition, alerting_sql.ALERT_TRANSITION),
    ("alert_acknowledge", alerting.alert_acknowledge, alerting_sql.ALERT_ACKNOWLEDGE),
    ("alert_outbox", alerting.alert_outbox, alerting_sql.ALERT_OUTBOX),
    ("parts_alert_run", alerting.parts_alert_run, alerting_sql.PARTS_ALERT_RUN),
]



@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_query(spark, name, job, sql, sf):
    data = sf_dir(sf)
    df = job(spark, data)
    expected = duck(data).sql(sql)
    assert list(df.columns) == list(expected.columns), (df.columns, expected.columns)
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)
