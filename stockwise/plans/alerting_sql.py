"""Reference queries (DuckDB) for the shortage-notice jobs in ``alerting.py`` (as of 2026-01-01)."""

from stockwise.plans.forecasting_sql import _DEPLETION
from stockwise.plans.sql_common import utrim

_AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

_LEVELS = f"""
, keyed AS (
  SELECT *, {utrim('part_name')} AS key_part,
         CASE WHEN days_1m <= 30 THEN '1month' WHEN days_6m <= 180 THEN '6month' END AS level
  FROM depletion
), levels AS (
  SELECT product, key_part AS part_name, r.level, r.supply, r.days_6m, r.days_1m, r.on_hand, r.part_stock, r.mode
  FROM (
    SELECT product, key_part,
           arg_max(struct_pack(level, supply, days_6m, days_1m, on_hand, part_stock, mode),
                   struct_pack(u := CASE level WHEN '1month' THEN 2 WHEN '6month' THEN 1 ELSE 0 END,
                               s := -supply, d1 := -coalesce(days_1m, 0.0), d6 := -coalesce(days_6m, 0.0),
                               ps := -part_stock)) AS r
    FROM keyed GROUP BY product, key_part)
)"""

ALERT_LEVEL = _DEPLETION + _LEVELS + "SELECT product, part_name, level, supply, days_6m, days_1m FROM levels"

_TRANSITION = _LEVELS + f"""
, j AS (
  SELECT coalesce(s.barcode, l.product) AS product, coalesce(s.part_name, l.part_name) AS part_name,
         l.level, l.supply, l.product IS NOT NULL AS covered, s.barcode IS NOT NULL AS known,
         s.last_supply AS p_ls, s.first_notified_at AS p_f, s.month1_sent AS p_m1, s.month6_sent AS p_m6
  FROM alert_state s FULL OUTER JOIN levels l ON s.barcode = l.product AND s.part_name = l.part_name
), k AS (
  SELECT *, CASE WHEN known THEN p_ls ELSE supply END AS ls0, CASE WHEN known THEN p_f END AS f0,
         CASE WHEN known THEN p_m1 ELSE false END AS m10, CASE WHEN known THEN p_m6 ELSE false END AS m60,
         covered AND level IS NOT NULL AS act, covered AND level IS NULL AS del
  FROM j
), k2 AS (SELECT *, act AND supply > ls0 + 1e-9 AS restock FROM k),
transition AS (
  SELECT product, part_name, level,
         CASE WHEN NOT act OR restock THEN NULL
              WHEN f0 IS NULL THEN 'initial'
              WHEN f0 + INTERVAL 30 DAY <= {_AS_OF} AND NOT m10 THEN '1month'
              WHEN f0 + INTERVAL 180 DAY <= {_AS_OF} AND NOT m60 THEN '6month' END AS notice,
         CASE WHEN act THEN supply ELSE ls0 END AS last_supply,
         CASE WHEN restock THEN NULL ELSE f0 END AS first_notified_at,
         CASE WHEN restock THEN false ELSE m10 END AS month1_sent,
         CASE WHEN restock THEN false ELSE m60 END AS month6_sent,
         del AS deleted
  FROM k2
)"""

ALERT_TRANSITION = _DEPLETION + _TRANSITION + """
SELECT product, part_name, level, notice, last_supply, first_notified_at, month1_sent, month6_sent, deleted
FROM transition
"""

_ACKNOWLEDGED = f"""
SELECT product, part_name, last_supply,
       CASE WHEN notice = 'initial' THEN {_AS_OF} ELSE first_notified_at END AS first_notified_at,
       month1_sent OR coalesce(notice = '1month', false) AS month1_sent,
       month6_sent OR coalesce(notice = '6month', false) AS month6_sent
FROM transition WHERE NOT deleted
"""

ALERT_ACKNOWLEDGE = _DEPLETION + _TRANSITION + _ACKNOWLEDGED

PARTS_ALERT_RUN = _DEPLETION + _TRANSITION + _ACKNOWLEDGED

ALERT_OUTBOX = _DEPLETION + _TRANSITION + f"""
SELECT {_AS_OF} AS run_at, t.product, t.part_name, l.on_hand, l.part_stock, l.supply,
       round(l.days_6m, 1) AS days_6m, round(l.days_1m, 1) AS days_1m, t.level, l.mode, t.notice
FROM transition t LEFT JOIN levels l ON l.product = t.product AND l.part_name = t.part_name
WHERE t.notice IS NOT NULL
"""
