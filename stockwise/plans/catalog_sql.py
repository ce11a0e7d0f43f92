"""Reference queries (DuckDB) for the catalogue jobs in ``catalog.py``."""

from stockwise.plans.sql_common import (ACTIVE, ASSIGNED, CATALOG, CURRENT_MODELS, LISTS, STOCK, VALID,
                                        positive, with_ctes)

PRODUCT_CATALOG = with_ctes(CATALOG) + "SELECT product FROM catalog"

READ_KEY_LISTS = with_ctes(LISTS) + "SELECT list_name, product FROM lists"

ACTIVE_PRODUCTS = with_ctes(LISTS, CATALOG, ACTIVE) + "SELECT product FROM active"

ASSIGN_MODE = with_ctes(LISTS, CATALOG, ACTIVE, ASSIGNED) + "SELECT product, mode FROM assigned"

SEARCH_PRODUCTS = with_ctes(LISTS, CATALOG, ACTIVE) + "SELECT product FROM active"

MANAGED_CATALOG = with_ctes(LISTS, CATALOG) + """
, keys AS (SELECT product FROM catalog UNION SELECT product FROM lists WHERE list_name = 'excluded')
SELECT k.product,
       k.product IN (SELECT product FROM lists WHERE list_name = 'excluded') AS excluded,
       CASE WHEN k.product IN (SELECT product FROM lists WHERE list_name = 'weekly')
            THEN 'weekly' ELSE 'monthly' END AS mode
FROM keys k
"""

TOP_PRODUCTS = with_ctes(VALID) + """
SELECT product, total_quantity, CAST(row_number() OVER (ORDER BY total_quantity DESC, product) AS INTEGER) AS rank
FROM (SELECT product, sum(qty) AS total_quantity FROM valid GROUP BY product)
ORDER BY total_quantity DESC, product LIMIT 20
"""

SHIPPED_INVENTORY = with_ctes(STOCK) + f"""
SELECT barcode, on_hand FROM cur_stock
WHERE barcode IN (SELECT barcode FROM shipment_rows WHERE {positive('quantity')})
"""

DATASET_STATUS = with_ctes(STOCK) + f"""
SELECT 'shipments' AS dataset, count(*) AS row_count FROM shipment_rows WHERE {positive('quantity')}
UNION ALL
SELECT 'inventory', count(*) FROM cur_stock
WHERE barcode IN (SELECT barcode FROM shipment_rows WHERE {positive('quantity')})
"""

LIST_MODELS = "SELECT DISTINCT barcode AS product FROM saved_models"

MODEL_COVERAGE = with_ctes(LISTS, CATALOG, ACTIVE, ASSIGNED) + """
SELECT a.product, a.mode,
       EXISTS (SELECT 1 FROM saved_models s WHERE s.barcode = a.product AND s.mode = a.mode) AS has_model
FROM assigned a
"""

MODELS_DUE = with_ctes(CURRENT_MODELS) + """
SELECT barcode, mode, trained_at FROM cur_models
WHERE trained_at + INTERVAL 30 DAY <= TIMESTAMP '2026-01-01 00:00:00'
"""

CURRENT_MODELS_TABLE = with_ctes(CURRENT_MODELS) + """
SELECT barcode, mode, model_id, learner, feature_cols, use_log1p, intercept, coef, n_periods, cv_rmse, trained_at
FROM cur_models
"""

_WEEKLY = "['week','year','week_sin','week_cos','holiday_days','work_days','is_may','is_june','is_nov','is_dec','lag_1','lag_2','lag_3','lag_4','lag_6','lag_8','lag_12','lag_26','lag_52','rolling_mean_4','rolling_std_4','rolling_mean_8','rolling_std_8']"
_MONTHLY = "['year','month','month_sin','month_cos','holiday_days','work_days','is_may','is_june','is_nov','is_dec','lag_1','lag_2','lag_3','lag_6','lag_12','rolling_mean_3','rolling_std_3']"
_MONTHLY_OLD = "['year','month','month_sin','month_cos','is_may','is_june','is_nov','is_dec','lag_1','lag_2','lag_3','lag_6','lag_12','rolling_mean_3','rolling_std_3']"
_CUST = "['cust_unique','cust_top_share','cust_unique_roll','cust_top_share_roll']"

MODEL_DEFAULTS = with_ctes(CURRENT_MODELS) + f"""
SELECT barcode, mode,
       coalesce(feature_cols, CASE
         WHEN mode = 'weekly' AND len(coef) = 27 THEN list_concat({_WEEKLY}, {_CUST})
         WHEN mode = 'weekly' THEN {_WEEKLY}
         WHEN len(coef) = 15 THEN {_MONTHLY_OLD}
         WHEN len(coef) = 21 THEN list_concat({_MONTHLY}, {_CUST})
         ELSE {_MONTHLY} END) AS feature_cols,
       coalesce(use_log1p, false) AS use_log1p,
       feature_cols IS NULL OR use_log1p IS NULL AS defaulted
FROM cur_models
"""
