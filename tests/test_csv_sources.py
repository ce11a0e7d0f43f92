"""CSV sources: required columns, text parsing and role resolution."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from stockwise.sources import csv_files


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "data.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_shipments_csv_keeps_bad_quantities_as_zero(spark):
    # made-up rows for the test
    path = _write("shipment_date,barcode,quantity,customer_id\n"
                  "2024-01-05,007,x,None\n2024-01-06,007,-3,c1\nbad,007,5,c1\n2024/01/07,A,12.0,\n")
    rows = sorted(tuple(r) for r in csv_files.read_shipments_csv(spark, path).collect())
    assert rows == [(dt.datetime(2024, 1, 5), "007", 0.0, None), (dt.datetime(2024, 1, 6), "007", 0.0, "c1"),
                    (dt.datetime(2024, 1, 7), "A", 12.0, None)]


def test_missing_required_columns_are_named(spark):
    path = _write("barcode,qty\nA,1\n")
    with pytest.raises(ValueError, match="shipment_date, quantity"):
        csv_files.read_shipments_csv(spark, path)


def test_inventory_and_parts_csv(spark):
    inv = _write("barcode,inventory\nA,5\nB,-2\nC,\n")
    assert sorted(tuple(r) for r in csv_files.read_inventory_csv(spark, inv).collect()) == [
        ("A", 5.0), ("B", 0.0), ("C", 0.0)]
    parts = _write("barcode,part_name,stock\nA,bolt,3\nA,nut,NaN\n")
    assert sorted(tuple(r) for r in csv_files.read_parts_csv(spark, parts).collect()) == [
        ("A", "bolt", 3.0), ("A", "nut", 0.0)]


def test_inventory_and_parts_roles():
    assert [r[1] for r in csv_files.resolve_inventory_roles(["品番コード", "在庫数"])] == ["品番コード", "在庫数"]
    roles = csv_files.resolve_parts_roles(["barcode", "部品名", "qty_left"])
    assert [(r[0], r[1], r[2]) for r in roles] == [("barcode", "barcode", "keyword"),
                                                   ("part_name", "部品名", "keyword"),
                                                   ("stock", "qty_left", "position")]
