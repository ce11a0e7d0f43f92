"""Reference queries (DuckDB) for the source jobs in ``sources.py``."""

from stockwise.plans.sql_common import STOCK, blank, is_nan, known_customer, positive, utrim, with_ctes

CLEAN_SHIPMENTS = f"""
SELECT barcode, shipped_at,
       CASE WHEN quantity IS NULL OR {is_nan('quantity')} OR quantity < 0 THEN 0.0 ELSE quantity END AS quantity,
       {known_customer('customer_id')} AS customer_id
FROM shipment_rows
WHERE shipped_at IS NOT NULL AND NOT {blank('barcode')}
"""

LOAD_DB_SHIPMENTS = f"""
SELECT shipped_at, barcode, quantity, customer_id FROM shipment_rows
WHERE shipped_at IS NOT NULL AND {positive('quantity')}
"""

LOAD_SHIPMENT_EXPORT = f"""
SELECT CAST(try_strptime({utrim('shipped_on')}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y/%m/%d']) AS TIMESTAMP) AS shipped_at,
       barcode,
       CASE WHEN q IS NULL OR {is_nan('q')} OR q < 0 THEN 0.0 ELSE q END AS quantity,
       {known_customer('customer')} AS customer_id
FROM (SELECT *, TRY_CAST({utrim('qty')} AS DOUBLE) AS q FROM shipment_export)
WHERE try_strptime({utrim('shipped_on')}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y/%m/%d']) IS NOT NULL
"""

RESOLVE_COLUMN_ROLES = """
SELECT * FROM (VALUES ('shipment_date', 'shipped_on', 'position'), ('barcode', 'barcode', 'keyword'),
                      ('quantity', 'qty', 'keyword'), ('customer', 'customer', 'keyword'))
  AS t(role, column_name, matched_by)
"""

CURRENT_STOCK = with_ctes(STOCK) + "SELECT barcode, counted_at, count_id, on_hand FROM cur_stock"

LOAD_BOM_PARTS = f"""
SELECT barcode, part_name,
       CASE WHEN stock IS NULL OR {is_nan('stock')} OR stock < 0 THEN 0.0 ELSE stock END AS stock
FROM bom_parts
"""

SOURCE_INTAKE = f"""
WITH amounts AS (
    SELECT 'shipments' AS source, barcode, TRY_CAST({utrim('qty')} AS DOUBLE) AS amount,
           try_strptime({utrim('shipped_on')}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y/%m/%d']) IS NULL AS rejected
    FROM shipment_export
    UNION ALL SELECT 'inventory', barcode, on_hand, false FROM stock_counts
    UNION ALL SELECT 'parts', barcode, stock, false FROM bom_parts),
judged AS (SELECT *, amount IS NULL OR {is_nan('amount')} OR amount < 0 AS bad FROM amounts)
SELECT source, barcode, count(*) AS n_rows, count(*) FILTER (rejected) AS n_rejected,
       count(*) FILTER (bad AND NOT rejected) AS n_repaired,
       coalesce(sum(amount) FILTER (NOT bad AND NOT rejected), 0.0) AS total
FROM judged GROUP BY source, barcode
"""
