"""Reference queries (DuckDB) for the fold and split jobs in ``training.py``."""

from stockwise.plans.demand_sql import _SERIES_CTES
from stockwise.plans.sql_common import ACTIVE, ASSIGNED, CATALOG, with_ctes

_ACTIVE_SERIES = with_ctes(*_SERIES_CTES, CATALOG, ACTIVE, ASSIGNED) + """
, s AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.product ORDER BY s.ds) - 1 AS idx,
         count(*) OVER (PARTITION BY s.product) AS n
  FROM series s JOIN assigned a ON a.product = s.product AND a.mode = s.mode
)"""

CV_FOLDS = _ACTIVE_SERIES + """
, p AS (
  SELECT product, any_value(mode) AS mode, any_value(n) AS n,
         least(4, greatest(2, any_value(n) // CASE WHEN any_value(mode) = 'weekly' THEN 20 ELSE 12 END)) AS k
  FROM s GROUP BY product
), f AS (
  SELECT product, mode, n, k, n // (k + 1) AS sz, unnest(range(0, k)) AS fold FROM p
)
SELECT f.product, f.mode, CAST(f.fold AS INTEGER) AS fold, CAST(f.n - (f.k - f.fold) * f.sz AS INTEGER) AS n_train,
       a.ds AS test_first_ds, b.ds AS test_last_ds
FROM f
JOIN s a ON a.product = f.product AND a.idx = f.n - (f.k - f.fold) * f.sz
JOIN s b ON b.product = f.product AND b.idx = f.n - (f.k - f.fold) * f.sz + f.sz - 1
WHERE f.sz > 0
"""

BACKTEST_SPLIT = _ACTIVE_SERIES + """
, p AS (
  SELECT a.product, any_value(a.mode) AS mode, coalesce(any_value(s.n), 0) AS n,
         CASE WHEN any_value(a.mode) = 'weekly' THEN 16 ELSE 12 END AS min_train,
         CASE WHEN any_value(a.mode) = 'weekly' THEN 8 ELSE 6 END AS min_eval
  FROM assigned a LEFT JOIN s ON s.product = a.product GROUP BY a.product
), t AS (
  SELECT *, least(CASE WHEN n - min_train >= min_eval THEN greatest(12, min_eval) ELSE 12 END, n - min_train) AS t
  FROM p
)
SELECT t.product, t.mode, CAST(t.n AS INTEGER) AS n,
       CASE WHEN t.n >= t.min_train + 2 AND t.t > 0 THEN CAST(t.t AS INTEGER) END AS n_test,
       CASE WHEN t.n >= t.min_train + 2 AND t.t > 0 THEN s.ds END AS first_test_ds,
       CASE WHEN t.n < t.min_train + 2
            THEN printf('series has %d periods; at least %d are needed', t.n, t.min_train + 2)
            WHEN t.t <= 0 THEN 'no periods left to test' END AS error
FROM t LEFT JOIN s ON s.product = t.product AND s.idx = t.n - t.t
"""
