"""SQL fragments (DuckDB dialect) shared by the reference queries of the jobs.

The reference queries state each job's result independently of the Spark
code, over the raw tables registered as views under their own names.  The
tests compare every job that has one with its reference query.
"""

# Leading/trailing white space, Unicode included (matches the Spark-side trim).
WS = r"[\s\v\x{85}\p{Z}]"


def utrim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_matches({expr}, '^{WS}*$'))"


def is_nan(expr: str) -> str:
    """NaN test written without ``isnan``, which misreports some NaN values under filters."""
    return f"(NOT isfinite({expr}) AND NOT isinf({expr}))"


def positive(expr: str) -> str:
    return f"({expr} IS NOT NULL AND NOT {is_nan(expr)} AND {expr} > 0)"


def known_customer(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} IN ('', 'nan', 'None', 'NaN') THEN NULL ELSE {expr} END"


def week_label(day: str) -> str:
    return f"CAST({day} + CAST(7 - isodow({day}) AS INTEGER) AS DATE)"


def holiday(d: str) -> str:
    return (f"(isodow({d}) >= 6 OR (month({d}) = 8 AND day({d}) BETWEEN 13 AND 15)"
            f" OR (month({d}) = 12 AND day({d}) >= 29) OR (month({d}) = 1 AND day({d}) <= 3))")


VALID = f"""
valid AS (
  SELECT barcode AS product, CAST(shipped_at AS DATE) AS day, quantity AS qty,
         {known_customer('customer_id')} AS customer, loaded_at
  FROM shipment_rows
  WHERE shipped_at IS NOT NULL AND NOT {blank('barcode')} AND {positive('quantity')}
)"""

LISTS = f"""
lists AS (
  SELECT DISTINCT list_name, k AS product FROM (
    SELECT list_name, {utrim('unnest(json_extract_string(payload, \'$[*]\'))')} AS k
    FROM list_files
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
  ) WHERE k IS NOT NULL AND k <> ''
)"""

CATALOG = f"""
catalog AS (
  SELECT DISTINCT barcode AS product FROM shipment_rows
  WHERE {positive('quantity')} AND NOT {blank('barcode')}
)"""

ACTIVE = """
active AS (
  SELECT product FROM catalog
  WHERE product NOT IN (SELECT product FROM lists WHERE list_name = 'excluded')
)"""

ASSIGNED = """
assigned AS (
  SELECT a.product,
         CASE WHEN w.product IS NOT NULL THEN 'weekly' ELSE 'monthly' END AS mode
  FROM active a LEFT JOIN (SELECT product FROM lists WHERE list_name = 'weekly') w
    ON a.product = w.product
)"""

# Valid shipments labelled with their product's mode and period.
LABELLED = f"""
labelled AS (
  SELECT v.*, m.mode,
         CASE WHEN m.mode = 'weekly' THEN {week_label('v.day')} ELSE last_day(v.day) END AS ds
  FROM valid v JOIN (
    SELECT DISTINCT v2.product,
           CASE WHEN w.product IS NOT NULL THEN 'weekly' ELSE 'monthly' END AS mode
    FROM valid v2 LEFT JOIN (SELECT product FROM lists WHERE list_name = 'weekly') w
      ON v2.product = w.product
  ) m ON v.product = m.product
)"""

TOTALS = """
totals AS (SELECT product, mode, ds, sum(qty) AS y FROM labelled GROUP BY product, mode, ds)"""

SERIES = """
bounds AS (SELECT product, any_value(mode) AS mode, min(ds) AS lo, max(ds) AS hi FROM totals GROUP BY product),
grid AS (
  SELECT product, mode, CAST(g AS DATE) AS ds
  FROM (SELECT product, mode, unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS g
        FROM bounds WHERE mode = 'weekly')
  UNION ALL
  SELECT product, mode, last_day(CAST(g AS DATE)) AS ds
  FROM (SELECT product, mode,
               unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS g
        FROM bounds WHERE mode = 'monthly')
),
series AS (
  SELECT g.product, g.mode, g.ds, coalesce(t.y, 0.0) AS y
  FROM grid g LEFT JOIN totals t ON g.product = t.product AND g.ds = t.ds
)"""

STOCK = f"""
stock AS (
  SELECT barcode, arg_max(struct_pack(counted_at, count_id, on_hand), struct_pack(counted_at, neg := -count_id)) AS s
  FROM stock_counts WHERE counted_at <= TIMESTAMP '2026-01-01 00:00:00' GROUP BY barcode
),
cur_stock AS (
  SELECT barcode, s.counted_at AS counted_at, s.count_id AS count_id,
         CASE WHEN s.on_hand IS NULL OR {is_nan('s.on_hand')} THEN 0.0 ELSE s.on_hand END AS on_hand
  FROM stock
)"""

CURRENT_MODELS = """
cur_models AS (
  SELECT barcode, mode, m.* FROM (
    SELECT barcode, mode,
           arg_max(struct_pack(model_id, learner, feature_cols, use_log1p, intercept, coef,
                               n_periods, cv_rmse, trained_at),
                   struct_pack(trained_at, model_id)) AS m
    FROM saved_models GROUP BY barcode, mode)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"
