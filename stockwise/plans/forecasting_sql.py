"""Reference queries (DuckDB) for the bill-of-materials, forecast and parts jobs in ``forecasting.py``."""

from stockwise.plans.catalog_sql import _CUST, _MONTHLY, _MONTHLY_OLD, _WEEKLY
from stockwise.plans.demand_sql import _SERIES_CTES
from stockwise.plans.sql_common import ACTIVE, ASSIGNED, CATALOG, CURRENT_MODELS, LISTS, STOCK, holiday, with_ctes

_RESOLVED = """
resolved AS (
  SELECT f.barcode, c.assembly_id, c.component_row_id, c.part_name, c.part_stock
  FROM (SELECT barcode, min(assembly_id) AS assembly_id FROM product_assemblies GROUP BY barcode) f
  JOIN assembly_components c ON c.assembly_id = f.assembly_id
)"""

_ROUTED = """
routed AS (
  SELECT l.barcode, l.item_id AS part_name, s.stock_quantity AS part_stock, 'item' AS source
  FROM (SELECT DISTINCT barcode, item_id FROM item_links
        WHERE barcode IN (SELECT product FROM lists WHERE list_name = 'routed')) l
  JOIN item_stock s ON s.item_id = l.item_id
  UNION ALL
  SELECT barcode, part_name, part_stock, 'assembly' AS source FROM resolved
  WHERE barcode NOT IN (SELECT product FROM lists WHERE list_name = 'routed')
)"""

RESOLVE_BOM = with_ctes(_RESOLVED) + "SELECT * FROM resolved"

ROUTE_BOM = with_ctes(LISTS, _RESOLVED, _ROUTED) + "SELECT barcode, part_name, part_stock, source FROM routed"

PRODUCTS_WITHOUT_BOM = with_ctes(LISTS, CATALOG, ACTIVE, _RESOLVED, _ROUTED) + """
SELECT product FROM active WHERE product NOT IN (SELECT barcode FROM routed)
"""

# --- Forecast chain -------------------------------------------------------------------------
# The recursion is a recursive CTE: each step appends its prediction to the history list.

_HOL = (f"len(list_filter(range(0, CASE WHEN mode = 'weekly' THEN 7 ELSE day(ds) END), "
        f"lambda i: {holiday('CAST(ds - CAST(i AS INTEGER) AS DATE)')}))")


def _lag(k: int) -> str:
    return f"CASE WHEN len(ext) >= {k} THEN ext[-{k}] ELSE 0.0 END"


def _frame(w: int) -> str:
    return f"list_concat(list_slice(ext, greatest(len(ext) - {w - 2}, 1), len(ext)), [ext[-1]])"


_W_LAGS, _M_LAGS = (1, 2, 3, 4, 6, 8, 12, 26, 52), (1, 2, 3, 6, 12)
_WINDOWS = ((3, "monthly"), (4, "weekly"), (8, "weekly"))
_FEATURE_VALUE = "CASE " + "\n".join(
    ["WHEN nm = 'week' AND mode = 'weekly' THEN weekofyear(ds)",
     "WHEN nm = 'year' THEN year(ds)",
     "WHEN nm = 'week_sin' AND mode = 'weekly' THEN sin(2 * pi() * weekofyear(ds) / 52.0)",
     "WHEN nm = 'week_cos' AND mode = 'weekly' THEN cos(2 * pi() * weekofyear(ds) / 52.0)",
     "WHEN nm = 'month' AND mode = 'monthly' THEN month(ds)",
     "WHEN nm = 'month_sin' AND mode = 'monthly' THEN sin(2 * pi() * month(ds) / 12.0)",
     "WHEN nm = 'month_cos' AND mode = 'monthly' THEN cos(2 * pi() * month(ds) / 12.0)",
     "WHEN nm = 'holiday_days' THEN hol",
     "WHEN nm = 'work_days' THEN CASE WHEN mode = 'weekly' THEN 7 ELSE day(ds) END - hol",
     "WHEN nm = 'is_may' THEN CAST(month(ds) = 5 AS INTEGER)",
     "WHEN nm = 'is_june' THEN CAST(month(ds) = 6 AS INTEGER)",
     "WHEN nm = 'is_nov' THEN CAST(month(ds) = 11 AS INTEGER)",
     "WHEN nm = 'is_dec' THEN CAST(month(ds) = 12 AS INTEGER)",
     "WHEN nm = 'period_index' THEN n + step - 1"]
    + [f"WHEN nm = 'lag_{k}' AND (mode = 'weekly' OR {k} IN {_M_LAGS}) THEN {_lag(k)}" for k in _W_LAGS]
    + [f"WHEN nm = 'rolling_mean_{w}' AND mode = '{m}' THEN list_avg({_frame(w)})" for w, m in _WINDOWS]
    + [f"WHEN nm = 'rolling_std_{w}' AND mode = '{m}' THEN list_aggregate({_frame(w)}, 'stddev_pop')"
       for w, m in _WINDOWS]
) + " ELSE 0.0 END"

_MODEL_CTES = with_ctes(*_SERIES_CTES, CATALOG, ACTIVE, ASSIGNED, CURRENT_MODELS) + f"""
, models AS (
  SELECT m.barcode AS product, m.mode, m.learner, m.intercept, m.coef, coalesce(m.use_log1p, false) AS use_log1p,
         coalesce(m.feature_cols, CASE
           WHEN m.mode = 'weekly' AND len(m.coef) = 27 THEN list_concat({_WEEKLY}, {_CUST})
           WHEN m.mode = 'weekly' THEN {_WEEKLY}
           WHEN len(m.coef) = 15 THEN {_MONTHLY_OLD}
           WHEN len(m.coef) = 21 THEN list_concat({_MONTHLY}, {_CUST})
           ELSE {_MONTHLY} END) AS feature_cols
  FROM cur_models m JOIN assigned a ON a.product = m.barcode AND a.mode = m.mode
), hist AS (
  SELECT product, any_value(mode) AS mode, count(*) AS n, max(ds) AS last_ds, list(y ORDER BY ds) AS ys
  FROM series GROUP BY product
)"""

_NEXT_DS = """CASE WHEN r.mode = 'weekly' THEN CAST(h.last_ds + CAST(7 * (r.step + 1) AS INTEGER) AS DATE)
     ELSE last_day(CAST(date_trunc('month', h.last_ds) + to_months(CAST(r.step + 1 AS INTEGER)) AS DATE)) END"""

_RECURSION = f"""
, rec(product, mode, step, ext, ds, yhat) AS (
  SELECT h.product, h.mode, 0, h.ys, NULL::DATE, NULL::DOUBLE
  FROM hist h JOIN models m ON m.product = h.product AND m.mode = h.mode AND m.learner = 'ridge'
  UNION ALL
  SELECT product, mode, step, list_append(ext, yhat), ds, yhat FROM (
    SELECT product, mode, step, ext, ds, CASE WHEN isnan(p) THEN 0.0 ELSE greatest(p, 0.0) END AS yhat FROM (
      SELECT *, CASE WHEN use_log1p THEN exp(r) - 1 ELSE r END AS p FROM (
        SELECT *, intercept + list_dot_product(coef, x) AS r FROM (
          SELECT *, list_transform(list_transform(feature_cols, lambda nm: CAST({_FEATURE_VALUE} AS DOUBLE)),
                                   lambda v: CASE WHEN isfinite(v) THEN v ELSE 0.0 END) AS x FROM (
            SELECT *, {_HOL} AS hol FROM (
              SELECT r.product, r.mode, r.step + 1 AS step, r.ext, h.n, m.intercept, m.coef, m.feature_cols,
                     m.use_log1p, {_NEXT_DS} AS ds
              FROM rec r JOIN hist h ON h.product = r.product
                         JOIN models m ON m.product = r.product AND m.mode = r.mode AND m.learner = 'ridge'
              WHERE r.step < CASE WHEN r.mode = 'weekly' THEN 24 ELSE 6 END))))))
)"""

FUTURE_FORECAST = _MODEL_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + _RECURSION + """
SELECT product, mode, CAST(step AS INTEGER) AS step, ds, yhat FROM rec WHERE step > 0
"""

_TREND = """
, trend AS (
  SELECT h.product, h.mode, CAST(s.step AS INTEGER) AS step, CAST(h.n + s.step - 1 AS INTEGER) AS period_index,
         CASE WHEN h.mode = 'weekly' THEN CAST(h.last_ds + CAST(7 * s.step AS INTEGER) AS DATE)
              ELSE last_day(CAST(date_trunc('month', h.last_ds) + to_months(CAST(s.step AS INTEGER)) AS DATE))
         END AS ds,
         greatest(0.0, m.intercept + m.coef[1] * (h.n + s.step - 1)) AS yhat
  FROM hist h JOIN models m ON m.product = h.product AND m.mode = h.mode AND m.learner = 'trend',
       LATERAL (SELECT unnest(range(1, CASE WHEN h.mode = 'weekly' THEN 25 ELSE 7 END)) AS step) s
)"""

TREND_FORECAST = _MODEL_CTES + _TREND + "SELECT product, mode, step, period_index, ds, yhat FROM trend"

_CONSUMPTION = _MODEL_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + _RECURSION + _TREND + """
, fc AS (
  SELECT product, mode, CAST(step AS INTEGER) AS step, yhat FROM rec WHERE step > 0
  UNION ALL SELECT product, mode, step, yhat FROM trend
), sums AS (
  SELECT product, sum(CASE WHEN step <= CASE WHEN mode = 'weekly' THEN 4 ELSE 1 END THEN yhat ELSE 0 END) AS c1,
         sum(yhat) AS c6
  FROM fc GROUP BY product
), cons AS (
  SELECT a.product, a.mode, m.product IS NOT NULL AS has_model,
         CASE WHEN m.product IS NOT NULL THEN coalesce(s.c1, 0.0) ELSE 0.0 END AS c1,
         CASE WHEN m.product IS NOT NULL THEN coalesce(s.c6, 0.0) ELSE 0.0 END AS c6
  FROM assigned a LEFT JOIN (SELECT DISTINCT product, mode FROM models) m ON m.product = a.product AND m.mode = a.mode
  LEFT JOIN sums s ON s.product = a.product
)"""

CONSUMPTION_FORECAST = _CONSUMPTION + "SELECT product, mode, has_model, c1, c6 FROM cons"

_COVER = f""", {STOCK.strip()}
, cover AS (
  SELECT c.product, c.mode, s.on_hand, c.c1,
         CASE WHEN NOT c.has_model OR s.on_hand IS NULL THEN NULL WHEN s.on_hand <= 0 THEN 0.0
              WHEN c.c1 <= 0 THEN 9999.0 ELSE s.on_hand / c.c1 END AS months_left,
         CASE WHEN NOT c.has_model OR s.on_hand IS NULL THEN NULL WHEN s.on_hand <= 0 THEN 0.0
              WHEN c.c1 <= 0 THEN 9999.0 ELSE 30.0 * s.on_hand / c.c1 END AS days_left
  FROM cons c LEFT JOIN cur_stock s ON s.barcode = c.product
)"""

PRODUCT_COVER = _CONSUMPTION + _COVER + "SELECT product, mode, on_hand, c1, months_left, days_left FROM cover"

LOW_STOCK_PRODUCTS = _CONSUMPTION + _COVER + """
SELECT product, mode, on_hand, months_left FROM cover WHERE months_left IS NOT NULL AND months_left < 1
"""

_DEPLETION = _CONSUMPTION + f""", {STOCK.strip()}, {_RESOLVED.strip()}, {_ROUTED.strip()}
, dep AS (
  SELECT a.product, a.mode, b.part_name, coalesce(s.on_hand, 0.0) AS on_hand,
         CASE WHEN b.part_stock IS NULL OR NOT isfinite(b.part_stock) AND NOT isinf(b.part_stock) THEN 0.0
              ELSE b.part_stock END AS part_stock,
         c.c1, c.c6
  FROM routed b JOIN assigned a ON a.product = b.barcode
  LEFT JOIN cur_stock s ON s.barcode = a.product
  LEFT JOIN cons c ON c.product = a.product
), depletion AS (
  SELECT product, mode, part_name, on_hand, part_stock, on_hand + part_stock AS supply, c1, c6,
         CASE WHEN c6 > 0 THEN (on_hand + part_stock) / c6 * 181 END AS days_6m,
         CASE WHEN c1 > 0 THEN (on_hand + part_stock) / c1 * 31 END AS days_1m
  FROM dep
)"""

PARTS_DEPLETION = _DEPLETION + """
SELECT product, mode, part_name, on_hand, part_stock, supply, c1, c6, days_6m, days_1m FROM depletion
"""

PARTS_ALERTS = _DEPLETION + """
SELECT product, part_name, '6month' AS horizon, CASE WHEN days_6m IS NULL THEN 'warning' ELSE 'alert' END AS kind,
       days_6m AS days
FROM depletion WHERE days_6m IS NULL OR days_6m <= 180
UNION ALL
SELECT product, part_name, '1month', CASE WHEN days_1m IS NULL THEN 'warning' ELSE 'alert' END, days_1m
FROM depletion WHERE days_1m IS NULL OR days_1m <= 30
"""

STOCK_STATUS_REPORT = _DEPLETION + """
SELECT product, part_name, round(days_6m, 1) AS days_6m_1dp, round(days_1m, 1) AS days_1m_1dp,
       CASE WHEN days_6m IS NULL THEN 'unknown' WHEN days_6m <= 180 THEN 'at risk' ELSE 'OK' END AS status_6m,
       CASE WHEN days_1m IS NULL THEN 'unknown' WHEN days_1m <= 30 THEN 'at risk' ELSE 'OK' END AS status_1m
FROM depletion
"""

_STANDARD = f"CASE WHEN mode = 'weekly' THEN {_WEEKLY} ELSE {_MONTHLY} END"

NEXT_STEP_FEATURES = with_ctes(*_SERIES_CTES) + f"""
, hist AS (
  SELECT product, any_value(mode) AS mode, count(*) AS n, max(ds) AS last_ds, list(y ORDER BY ds) AS ext
  FROM series GROUP BY product
), nxt AS (
  SELECT *, 1 AS step,
         CASE WHEN mode = 'weekly' THEN CAST(last_ds + 7 AS DATE)
              ELSE last_day(CAST(date_trunc('month', last_ds) + INTERVAL 1 MONTH AS DATE)) END AS ds
  FROM hist
)
SELECT product, mode, ds,
       list_transform({_STANDARD}, lambda nm: CAST({_FEATURE_VALUE} AS DOUBLE)) AS features
FROM (SELECT *, {_HOL} AS hol FROM nxt)
"""
