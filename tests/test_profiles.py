"""Demand by latest correction, and date-range profiles against exact counts."""

from __future__ import annotations

import math

from stockwise.functions.text import known_customer
from stockwise.operators import corrections
from stockwise.plans import demand
from stockwise.session import new_output_path
from stockwise.sources.shipments import valid_shipments
from tests.conftest import sf_dir

ROWS = "line_id long, loaded_at string, quantity double, shipped_at string, barcode string"


def test_only_the_latest_correction_counts(spark):
    nan = float("nan")
    lines = [(1, "2025-01-02", 5.0, "2025-01-01", "a"), (1, "2025-01-03", 7.0, "2025-01-01", "a"),
             # Corrected to another product and month; to an invalid row; to the same again.
             (2, "2025-01-02", 4.0, "2025-01-05", "a"), (2, "2025-02-09", 4.0, "2025-02-05", "b"),
             (3, "2025-01-02", 9.0, "2025-01-05", "a"), (3, "2025-01-04", 0.0, "2025-01-05", "a"),
             (4, "2025-01-02", 1.0, "2025-01-05", "a"), (4, "2025-01-02", 1.0, "2025-01-05", "a"),
             # Ties: the greatest quantity, NaN being none; then the latest day; then the greatest key.
             (5, "2025-01-02", nan, "2025-01-05", "c"), (5, "2025-01-02", 2.0, "2025-01-05", "c"), (5, "2025-01-02", 3.0, None, "c"),
             (6, "2025-01-02", 8.0, "2025-01-05", "c"), (6, "2025-01-02", 8.0, "2025-01-06", None), (7, "2025-01-02", None, None, " ")]
    def run(rows):
        table = spark.createDataFrame(rows, ROWS).selectExpr("line_id", "CAST(loaded_at AS timestamp_ntz) loaded_at", "quantity",
                                                             "CAST(shipped_at AS timestamp_ntz) shipped_at", "barcode")
        return {(r["product"], str(r["ds"])): tuple(r[2:]) for r in corrections.corrected_demand(table).collect()}
    found = run(lines)
    assert found == {("a", "2025-01-31"): (27.0, 8.0, 4), ("b", "2025-02-28"): (4.0, 4.0, 0), ("c", "2025-01-31"): (10.0, 0.0, 2)}
    assert {k: v[1] for k, v in run(lines * 3).items()} == {k: v[1] for k, v in found.items()}
    assert run(lines[:1])[("a", "2025-01-31")] == (5.0, 5.0, 0)


def test_profiles_are_close_to_exact_counts(spark):
    data = sf_dir("sf0.01")
    ranges = [*demand.PROFILE_RANGES, ("2024-02-29", "2024-02-29"), ("2021-03-02", "2023-07-15"), ("1999-01-01", "1999-12-31")]
    found = {(str(r["first_day"]), str(r["last_day"]), r["product"]): r for r in demand.date_range_profile(spark, data, ranges).collect()}
    rows = valid_shipments(spark.read.parquet(f"{data}/shipment_rows.parquet"), (known_customer("customer_id").alias("customer"),)).toPandas()
    rows["day"] = rows["day"].astype(str)
    exact = 0
    customers_off, ranks_off = [], []
    for first, last in ranges:
        for product, part in rows[rows["day"].between(first, last)].groupby("product"):
            got, n = found[first, last, product], len(part)
            exact += 1
            assert got["n_rows"] == n and math.isclose(got["quantity"], part["qty"].sum(), rel_tol=1e-9)
            known = part["customer"].nunique()
            customers_off.append(abs(got["customers"] - known) / max(known, 1))
            values = part["qty"].sort_values().to_numpy()
            for p, value in ((0.25, got["q25"]), (0.75, got["q75"])):
                within = [values[max(1, math.floor((p - e) * n)) - 1] <= value <= values[min(n, math.ceil((p + e) * n) + 1) - 1] for e in (0.01, 0.03)]
                assert within[1]
                ranks_off.append(not within[0])
            assert math.isclose(got["cap"], got["q75"] + 1.5 * max(got["q75"] - got["q25"], 1e-6))
    assert exact == len(found) > 0
    assert max(customers_off) <= 0.15 and sum(off > 0.05 for off in customers_off) <= 0.01 * exact
    assert sum(ranks_off) <= 0.01 * len(ranks_off)


def test_stored_summaries_answer_without_the_shipments(spark):
    from stockwise.operators.profiles import daily_summaries

    path = new_output_path(spark, "test-summaries")
    daily_summaries(spark.read.parquet(f"{sf_dir('sf0.001')}/shipment_rows.parquet")).write.parquet(path)
    assert demand.date_range_profile(spark, "no-such-folder", summaries_path=path).count() > 0
