"""Taking in the three sources: every row is either cleaned or set aside."""

from __future__ import annotations

import pytest

from stockwise.session import new_output_path
from stockwise.sources.intake import take_in

EXPORT = "shipped_on string, barcode string, qty string, customer string"


def test_rows_are_cleaned_or_set_aside(spark):
    # Made up for the test: unreadable dates and amounts, repeated rows and a product without a key.
    shipped = [("2024-01-05", "A", "2", "x"), ("2024-01-05", "A", "2", "x"), ("2024-01-06", "A", "?", None), ("2024-02-31", "A", "5", "x"),
               ("2024-01-07", None, "0", "x"), ("never", None, "-1", "x")]
    counts = [(1, "A", float("nan")), (2, "A", 7.0), (3, "A ", -2.0)]
    parts = [("A", "bolt", None), ("A", "nut", 0.0)]
    path = new_output_path(spark, "test-intake")
    report = take_in(spark.createDataFrame(shipped, EXPORT), spark.createDataFrame(counts, "count_id long, barcode string, on_hand double"),
                     spark.createDataFrame(parts, "barcode string, part_name string, stock double"), path)
    assert {tuple(r) for r in report.collect()} == {
        ("shipments", "A", 4, 1, 1, 4.0), ("shipments", None, 2, 1, 0, 0.0), ("inventory", "A", 2, 0, 1, 7.0),
        ("inventory", "A ", 1, 0, 1, 0.0), ("parts", "A", 2, 0, 1, 0.0)}
    assert sorted(tuple(r) for r in spark.read.parquet(f"{path}/rejected").collect()) == sorted([shipped[3], shipped[5]], key=lambda r: r[0])
    assert spark.read.parquet(f"{path}/shipments").count() == 4
    assert spark.read.parquet(f"{path}/inventory").columns == ["barcode", "on_hand", "repaired"]


def test_a_missing_column_is_named(spark):
    export = spark.createDataFrame([], EXPORT)
    parts = spark.createDataFrame([], "barcode string, part_name string, stock double")
    with pytest.raises(ValueError, match="on_hand"):
        take_in(export, parts.select("barcode"), parts, new_output_path(spark, "test-intake"))
    with pytest.raises(ValueError, match="part_name, stock"):
        take_in(export, spark.createDataFrame([], "barcode string, on_hand double"), parts.select("barcode"), new_output_path(spark, "test-intake"))
