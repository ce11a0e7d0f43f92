"""Edge cases of the sources: cleaning, column roles, key lists and selections."""

from __future__ import annotations

import datetime as dt

from stockwise.operators import catalog
from stockwise.sources import key_lists as kl
from stockwise.sources import shipments as ship


def test_clean_and_db_rules(spark):
    rows = [(1, dt.datetime(2024, 1, 5), "A", float("nan"), "None", dt.datetime(2024, 1, 5)),
            (2, dt.datetime(2024, 1, 6), "A", -3.0, "c1", dt.datetime(2024, 1, 6)),
            (3, None, "A", 5.0, "c1", dt.datetime(2024, 1, 6)),
            (4, dt.datetime(2024, 1, 7), " ", 5.0, "NAN", dt.datetime(2024, 1, 7)),
            (5, dt.datetime(2024, 1, 8), "A ", 5.0, "", dt.datetime(2024, 1, 8))]
    df = spark.createDataFrame(rows, "line_id long, shipped_at timestamp_ntz, barcode string, quantity double, "
                                     "customer_id string, loaded_at timestamp_ntz")
    clean = sorted(tuple(r) for r in ship.clean_shipments(df).collect())
    assert clean == [("A", dt.datetime(2024, 1, 5), 0.0, None), ("A", dt.datetime(2024, 1, 6), 0.0, "c1"),
                     ("A ", dt.datetime(2024, 1, 8), 5.0, None)]
    db = ship.load_db_shipments(df).collect()
    assert sorted(r["barcode"] for r in db) == [" ", "A "]


def test_column_roles_by_keyword_and_position():
    roles = ship.resolve_column_roles(["出荷完了日", "バーコード", "数量", "顧客ID"])
    assert roles == [("shipment_date", "出荷完了日", "position"), ("barcode", "バーコード", "keyword"),
                     ("quantity", "数量", "keyword"), ("customer", "顧客ID", "keyword")]
    roles = ship.resolve_column_roles(["day", "sku", "amount"])
    assert [r[2] for r in roles] == ["position", "position", "position", None]


def test_export_parsing(spark):
    rows = [("2024-01-05", "A", " 7 ", "x"), ("2024/01/06", " B", "1e3", None), ("2024-13-45", "C", "1", "y"),
            ("2024-01-07 10:30:00", "D", "x", "nan"), ("bad", "E", "1", "z"), ("", "F", "-3", "")]
    df = spark.createDataFrame(rows, "shipped_on string, barcode string, qty string, customer string")
    got = sorted(tuple(r) for r in ship.load_shipment_export(df).collect())
    assert got == [(dt.datetime(2024, 1, 5), "A", 7.0, "x"), (dt.datetime(2024, 1, 6), " B", 1000.0, None),
                   (dt.datetime(2024, 1, 7, 10, 30), "D", 0.0, None)]


def test_key_lists_and_idempotent_update(spark):
    # made-up list fragments for the test, including malformed ones
    files = spark.createDataFrame(
        [(1, "weekly", '[" a ", "", 12345, "a"]'), (2, "weekly", '{"k": ["z"]}'), (3, "weekly", "[bad"),
         (4, "excluded", None), (5, "excluded", '["\\u3000b\\t"]')],
        "file_id long, list_name string, payload string")
    lists = kl.read_key_lists(files)
    assert sorted(tuple(r) for r in lists.collect()) == [("excluded", "b"), ("weekly", "12345"), ("weekly", "a")]
    once = kl.update_key_list(spark, lists, "weekly", add=[" c ", "d"], remove=["d", "a"])
    assert sorted(r[0] for r in once.collect()) == ["12345", "c"]
    twice_lists = once.selectExpr("'weekly' as list_name", "product")
    twice = kl.update_key_list(spark, twice_lists, "weekly", add=[" c ", "d"], remove=["d", "a"])
    assert sorted(r[0] for r in twice.collect()) == ["12345", "c"]


def test_sample_is_repeatable_and_exact_in_size(spark):
    valid = spark.createDataFrame([(f"p{i}", 1.0) for i in range(50)], "product string, qty double")
    a = sorted(r[0] for r in catalog.sample_products(valid, 7, 42).collect())
    b = sorted(r[0] for r in catalog.sample_products(valid.repartition(5), 7, 42).collect())
    assert a == b and len(set(a)) == 7
    assert len(catalog.sample_products(valid, 500, 42).collect()) == 50


def test_key_lists_take_only_whole_json_arrays(spark):
    # Made up for the test: fragments that a lenient parser would accept in part.
    payloads = ['["a", 7]', '["b"] trailing', "['c']", '["d"]["e"]', "[NaN]", '{"f": 1}', None]
    files = spark.createDataFrame([("weekly", p) for p in payloads], "list_name string, payload string")
    assert {row["product"] for row in kl.read_key_lists(files).collect()} == {"a", "7"}


def test_export_quantities_are_decimal_numbers(spark):
    # Made up for the test: texts that a cast to double reads, but that are no quantities.
    texts = ["12", " 7 ", "1e3", "12d", "0x1p3", "inf", "-3", ""]
    export = spark.createDataFrame([("2024-01-02", "k", t, None) for t in texts],
                                   "shipped_on string, barcode string, qty string, customer string")
    assert [row["quantity"] for row in ship.load_shipment_export(export).collect()] == [12, 7, 1000, 0, 0, 0, 0, 0]
