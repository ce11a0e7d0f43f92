"""Reference queries (DuckDB) for the demand and feature jobs in ``demand.py``."""

from stockwise.plans.sql_common import (LABELLED, LISTS, SERIES, TOTALS, VALID, holiday, week_label,
                                        with_ctes)

_SERIES_CTES = (VALID, LISTS, LABELLED, TOTALS, SERIES)

WEEKLY_DEMAND = with_ctes(VALID) + f"""
SELECT product, {week_label('day')} AS ds, sum(qty) AS y FROM valid GROUP BY ALL
"""

MONTHLY_DEMAND = with_ctes(VALID) + """
SELECT product, last_day(day) AS ds, sum(qty) AS y FROM valid GROUP BY ALL
"""

DEMAND_SERIES = with_ctes(*_SERIES_CTES) + "SELECT product, mode, ds, y FROM series"

_CAPS = """
, q AS (
  SELECT product, any_value(mode) AS mode, count(*) AS n,
         quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.75) AS q75
  FROM series GROUP BY product
), caps AS (
  SELECT *, greatest(q75 + 1.5 * greatest(q75 - q25, 0.000001), 0.0) AS cap FROM q
), capped AS (
  SELECT s.product, s.mode, s.ds, least(s.y, c.cap) AS y, s.y AS y_raw, c.cap
  FROM series s JOIN caps c USING (product)
)"""

OUTLIER_CAPS = with_ctes(*_SERIES_CTES) + _CAPS + """
SELECT c.product, c.mode, CAST(c.n AS INTEGER) AS n, c.q25, c.q75, c.cap,
       CAST((SELECT count(*) FROM capped x WHERE x.product = c.product AND x.y_raw > c.cap) AS INTEGER) AS n_capped
FROM caps c
"""

LOG_TRANSFORM_FLAGS = with_ctes(*_SERIES_CTES) + _CAPS + """
, st AS (
  SELECT product, any_value(mode) AS mode, count(*) AS n, min(y) AS lo, max(y) AS hi,
         CASE WHEN count(*) >= 3 AND max(y) > min(y) THEN skewness(y) END AS skewness
  FROM capped GROUP BY product
)
SELECT product, mode, CAST(n AS INTEGER) AS n, skewness,
       coalesce(n >= 12 AND lo >= 0 AND hi >= 10 AND skewness > 1, false) AS use_log1p
FROM st
"""

HISTORY_TAIL = with_ctes(*_SERIES_CTES) + """
SELECT product, mode, ds, y FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY ds DESC) AS rn FROM series)
WHERE rn <= CASE WHEN mode = 'weekly' THEN 53 ELSE 13 END
"""

LATE_ROW_RESTATEMENTS = with_ctes(VALID) + """
SELECT product, last_day(day) AS ds,
       coalesce(sum(qty) FILTER (WHERE loaded_at < CAST(last_day(day) + 1 AS TIMESTAMP)), 0.0) AS y_at_close,
       sum(qty) AS y_final,
       count(*) FILTER (WHERE loaded_at >= CAST(last_day(day) + 1 AS TIMESTAMP)) AS n_late
FROM valid GROUP BY ALL
HAVING count(*) FILTER (WHERE loaded_at >= CAST(last_day(day) + 1 AS TIMESTAMP)) > 0
"""

_COUNTS = """shipped_at IS NOT NULL AND barcode IS NOT NULL AND NOT regexp_full_match(barcode, '\\s*')
       AND quantity > 0 AND NOT isnan(quantity)"""

CORRECTED_DEMAND = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC,
               CASE WHEN isnan(quantity) THEN NULL ELSE quantity END DESC NULLS LAST,
               shipped_at DESC NULLS LAST, encode(barcode) DESC NULLS LAST) = 1 AS final
    FROM shipment_rows)
SELECT barcode AS product, last_day(CAST(shipped_at AS DATE)) AS ds, sum(quantity) AS y_reported,
       coalesce(sum(quantity) FILTER (WHERE final), 0.0) AS y_corrected, count(*) FILTER (WHERE NOT final) AS n_superseded
FROM versions WHERE {_COUNTS}
GROUP BY ALL
"""

_HOLIDAYS = f"""
CAST(CASE WHEN mode = 'weekly'
     THEN (SELECT count(*) FROM range(0, 7) r(i) WHERE {holiday('CAST(ds - CAST(r.i AS INTEGER) AS DATE)')})
     ELSE (SELECT count(*) FROM range(0, day(ds)) r(i) WHERE {holiday('CAST(ds - CAST(r.i AS INTEGER) AS DATE)')})
END AS INTEGER)"""

PERIOD_WORKDAYS = with_ctes(*_SERIES_CTES) + f"""
SELECT mode, ds, holiday_days,
       CAST(CASE WHEN mode = 'weekly' THEN 7 ELSE day(ds) END - holiday_days AS INTEGER) AS work_days
FROM (SELECT mode, ds, {_HOLIDAYS} AS holiday_days FROM (SELECT DISTINCT mode, ds FROM series))
"""

WEEKLY_CALENDAR = with_ctes(*_SERIES_CTES) + """
SELECT ds, CAST(weekofyear(ds) AS INTEGER) AS week, CAST(year(ds) AS INTEGER) AS year,
       sin(2 * pi() * weekofyear(ds) / 52.0) AS week_sin, cos(2 * pi() * weekofyear(ds) / 52.0) AS week_cos,
       CAST(month(ds) = 5 AS INTEGER) AS is_may, CAST(month(ds) = 6 AS INTEGER) AS is_june,
       CAST(month(ds) = 11 AS INTEGER) AS is_nov, CAST(month(ds) = 12 AS INTEGER) AS is_dec
FROM (SELECT DISTINCT ds FROM series WHERE mode = 'weekly')
"""

MONTHLY_CALENDAR = with_ctes(*_SERIES_CTES) + """
SELECT ds, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
       sin(2 * pi() * month(ds) / 12.0) AS month_sin, cos(2 * pi() * month(ds) / 12.0) AS month_cos,
       CAST(month(ds) = 5 AS INTEGER) AS is_may, CAST(month(ds) = 6 AS INTEGER) AS is_june,
       CAST(month(ds) = 11 AS INTEGER) AS is_nov, CAST(month(ds) = 12 AS INTEGER) AS is_dec
FROM (SELECT DISTINCT ds FROM series WHERE mode = 'monthly')
"""


def _lag(k: int, weekly_only: bool) -> str:
    expr = f"coalesce(lag(y, {k}) OVER w, 0.0)"
    return f"CASE WHEN mode = 'weekly' THEN {expr} END" if weekly_only else expr


def _roll(k: int, weekly: bool, stat: str) -> str:
    frame = f"OVER (PARTITION BY product ORDER BY ds ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    cond = "mode = 'weekly'" if weekly else "mode = 'monthly'"
    return f"CASE WHEN {cond} THEN {stat}(y) {frame} END"


_LAGS = ",\n".join(f"{_lag(k, k in (4, 8, 26, 52))} AS lag_{k}" for k in (1, 2, 3, 4, 6, 8, 12, 26, 52))
_ROLLS = ",\n".join(
    f"{_roll(k, k != 3, 'avg')} AS rolling_mean_{k}, {_roll(k, k != 3, 'stddev_pop')} AS rolling_std_{k}"
    for k in (3, 4, 8))

LAG_FEATURES = with_ctes(*_SERIES_CTES) + f"""
SELECT product, mode, ds, {_LAGS}
FROM series WINDOW w AS (PARTITION BY product ORDER BY ds)
"""

ROLLING_FEATURES = with_ctes(*_SERIES_CTES) + f"""
SELECT product, mode, ds, {_ROLLS} FROM series
"""


def _features(mode: str, capped: bool) -> str:
    src = "capped" if capped else "series"
    caps = _CAPS if capped else ""
    if mode == "weekly":
        cal = """CAST(weekofyear(ds) AS DOUBLE) AS week, CAST(year(ds) AS DOUBLE) AS year,
       sin(2 * pi() * weekofyear(ds) / 52.0) AS week_sin, cos(2 * pi() * weekofyear(ds) / 52.0) AS week_cos"""
        lags = (1, 2, 3, 4, 6, 8, 12, 26, 52)
        rolls = (4, 8)
    else:
        cal = """CAST(year(ds) AS DOUBLE) AS year, CAST(month(ds) AS DOUBLE) AS month,
       sin(2 * pi() * month(ds) / 12.0) AS month_sin, cos(2 * pi() * month(ds) / 12.0) AS month_cos"""
        lags = (1, 2, 3, 6, 12)
        rolls = (3,)
    lag_cols = ", ".join(f"coalesce(lag(y, {k}) OVER w, 0.0) AS lag_{k}" for k in lags)
    roll_cols = ", ".join(
        f"avg(y) OVER (w ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS rolling_mean_{k}, "
        f"stddev_pop(y) OVER (w ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS rolling_std_{k}"
        for k in rolls)
    return with_ctes(*_SERIES_CTES) + caps + f"""
SELECT product, ds, y, {cal},
       CAST(holiday_days AS DOUBLE) AS holiday_days,
       CAST(CASE WHEN mode = 'weekly' THEN 7 ELSE day(ds) END - holiday_days AS DOUBLE) AS work_days,
       CAST(month(ds) = 5 AS DOUBLE) AS is_may, CAST(month(ds) = 6 AS DOUBLE) AS is_june,
       CAST(month(ds) = 11 AS DOUBLE) AS is_nov, CAST(month(ds) = 12 AS DOUBLE) AS is_dec,
       {lag_cols}, {roll_cols}
FROM (SELECT *, {_HOLIDAYS} AS holiday_days FROM {src} WHERE mode = '{mode}')
WINDOW w AS (PARTITION BY product ORDER BY ds)
"""


WEEKLY_FEATURES = _features("weekly", True)
MONTHLY_FEATURES = _features("monthly", True)

_STATS = """
, per_customer AS (
  SELECT product, mode, ds, customer, sum(qty) AS q FROM labelled WHERE customer IS NOT NULL GROUP BY ALL
), stats AS (
  SELECT product, mode, ds, CAST(count(*) AS DOUBLE) AS cust_unique, max(q) / sum(q) AS cust_top_share
  FROM per_customer GROUP BY ALL
)"""

CUSTOMER_PERIOD_STATS = with_ctes(*_SERIES_CTES) + _STATS + " SELECT * FROM stats"

CUSTOMER_FEATURES = with_ctes(*_SERIES_CTES) + _STATS + """
, span AS (
  SELECT s.product, s.mode, s.ds, coalesce(st.cust_unique, 0.0) AS cu, coalesce(st.cust_top_share, 0.0) AS ct
  FROM series s
  JOIN (SELECT product, min(ds) AS lo, max(ds) AS hi FROM stats GROUP BY product) b
    ON s.product = b.product AND s.ds BETWEEN b.lo AND b.hi
  LEFT JOIN stats st ON st.product = s.product AND st.ds = s.ds
), rolled AS (
  SELECT product, ds, cu, ct,
         CASE WHEN mode = 'weekly' THEN avg(cu) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
              ELSE avg(cu) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS cur,
         CASE WHEN mode = 'weekly' THEN avg(ct) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
              ELSE avg(ct) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ctr
  FROM span WINDOW w AS (PARTITION BY product ORDER BY ds)
)
SELECT s.product, s.mode, s.ds, coalesce(r.cu, 0.0) AS cust_unique, coalesce(r.ct, 0.0) AS cust_top_share,
       coalesce(r.cur, 0.0) AS cust_unique_roll, coalesce(r.ctr, 0.0) AS cust_top_share_roll
FROM series s LEFT JOIN rolled r ON s.product = r.product AND s.ds = r.ds
"""

FORECAST_CALENDAR = with_ctes(*_SERIES_CTES) + f"""
, steps AS (
  SELECT product, mode, CAST(step AS INTEGER) AS step,
         CASE WHEN mode = 'weekly' THEN CAST(hi + CAST(7 * step AS INTEGER) AS DATE)
              ELSE last_day(CAST(date_trunc('month', hi) + to_months(CAST(step AS INTEGER)) AS DATE)) END AS ds
  FROM (SELECT product, any_value(mode) AS mode, max(ds) AS hi FROM series GROUP BY product),
       LATERAL (SELECT unnest(generate_series(1, CASE WHEN mode = 'weekly' THEN 24 ELSE 6 END)) AS step)
)
SELECT product, mode, step, ds, holiday_days,
       CAST(CASE WHEN mode = 'weekly' THEN 7 ELSE day(ds) END - holiday_days AS INTEGER) AS work_days
FROM (SELECT *, {_HOLIDAYS} AS holiday_days FROM steps)
"""
