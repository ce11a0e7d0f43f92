"""Shortage-notice state: first notices, reminders, reset on restock, clear on recovery.

State is a table keyed by (product, part_name) with last_supply,
first_notified_at, month1_sent and month6_sent.  A run joins the previous
state to the current alert levels (a full outer join on the key), decides
each key's notice, and only marks notices as sent once delivery is
confirmed, so failed deliveries are retried next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.numeric import round_half_away

RESTOCK_EPSILON = 1e-9
REMINDER_1_DAYS, REMINDER_2_DAYS = 30, 180
STATE_SCHEMA = ("product string, part_name string, last_supply double, first_notified_at timestamp_ntz, "
                "month1_sent boolean, month6_sent boolean")
OUTBOX_SCHEMA = ("run_at timestamp_ntz, product string, part_name string, on_hand double, part_stock double, supply double, "
                 "days_6m double, days_1m double, level string, mode string, notice string")
STATE_COLUMNS = ("product", "part_name", "last_supply", "first_notified_at", "month1_sent", "month6_sent")


def state_from_table(alert_state: DataFrame) -> DataFrame:
    """The stored state with the product key named ``product``."""
    return alert_state.select(F.col("barcode").alias("product"), *STATE_COLUMNS[1:])


def alert_transition(state: DataFrame, levels: DataFrame, as_of: str) -> DataFrame:
    """Advance the state by one run; the result is the state before delivery.

    Rules, first match wins: (1) key not in this run: unchanged; (2) no
    level: deleted; (3) supply rose: reset to unsent; (4) never notified:
    'initial'; (5) 30+ days since the first notice, first reminder unsent:
    '1month'; (6) 180+ days, second reminder unsent: '6month'; (7) nothing.
    Rules 3-7 store the current supply.
    """
    prev = state.select("product", "part_name", *[F.col(c).alias(f"p_{c}") for c in STATE_COLUMNS[2:]],
                        F.lit(True).alias("_in_state"))
    cur = levels.select("product", "part_name", "level", "supply", F.lit(True).alias("_covered"))
    j = prev.join(cur, ["product", "part_name"], "full_outer")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")

    covered = F.coalesce("_covered", F.lit(False))
    known = F.coalesce("_in_state", F.lit(False))
    last_supply = F.when(known, F.col("p_last_supply")).otherwise(F.col("supply"))
    first = F.when(known, F.col("p_first_notified_at"))
    m1 = F.when(known, F.col("p_month1_sent")).otherwise(F.lit(False))
    m6 = F.when(known, F.col("p_month6_sent")).otherwise(F.lit(False))

    deleted = covered & F.col("level").isNull()
    active = covered & F.col("level").isNotNull()
    restocked = active & (F.col("supply") > last_supply + F.lit(RESTOCK_EPSILON))
    due = active & ~restocked

    def days_since_first(n):
        return first.isNotNull() & (first + F.make_dt_interval(F.lit(n)) <= as_of_ts)

    notice = (F.when(~due, F.lit(None))
              .when(first.isNull(), F.lit("initial"))
              .when(days_since_first(REMINDER_1_DAYS) & ~m1, F.lit("1month"))
              .when(days_since_first(REMINDER_2_DAYS) & ~m6, F.lit("6month")))
    return j.select(
        "product", "part_name", "level",
        notice.cast("string").alias("notice"),
        F.when(active, F.col("supply")).otherwise(last_supply).alias("last_supply"),
        F.when(restocked, F.lit(None).cast("timestamp_ntz")).otherwise(first).alias("first_notified_at"),
        F.when(restocked, F.lit(False)).otherwise(m1).alias("month1_sent"),
        F.when(restocked, F.lit(False)).otherwise(m6).alias("month6_sent"),
        deleted.alias("deleted"),
    )


def alert_acknowledge(transition: DataFrame, failed: DataFrame, as_of: str) -> DataFrame:
    """The new state: delivered notices are marked sent, failed ones stay pending.

    ``failed`` holds (product, part_name) keys whose delivery failed.
    Deleted keys are dropped.
    """
    failed = failed.select("product", "part_name").distinct().withColumn("_failed", F.lit(True))
    t = transition.where(~F.col("deleted")).join(failed, ["product", "part_name"], "left")
    sent = F.col("notice").isNotNull() & ~F.coalesce("_failed", F.lit(False))
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    return t.select(
        "product", "part_name", "last_supply",
        F.when(sent & (F.col("notice") == "initial"), as_of_ts).otherwise(F.col("first_notified_at"))
        .alias("first_notified_at"),
        (F.col("month1_sent") | (sent & (F.col("notice") == "1month"))).alias("month1_sent"),
        (F.col("month6_sent") | (sent & (F.col("notice") == "6month"))).alias("month6_sent"),
    )


def alert_outbox(transition: DataFrame, levels: DataFrame, as_of: str) -> DataFrame:
    """One digest line per notice, with the chosen part row's stock figures."""
    figures = levels.select("product", "part_name", "on_hand", "part_stock", "supply", "days_6m",
                            "days_1m", "mode")
    return (
        transition.where(F.col("notice").isNotNull())
        .select("product", "part_name", "level", "notice")
        .join(figures, ["product", "part_name"], "left")
        .select(
            F.lit(as_of).cast("timestamp_ntz").alias("run_at"), "product", "part_name",
            "on_hand", "part_stock", "supply",
            round_half_away("days_6m", 1).alias("days_6m"), round_half_away("days_1m", 1).alias("days_1m"),
            "level", "mode", "notice")
    )
