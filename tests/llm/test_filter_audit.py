"""The filter audit against applying every order of filters to every document, on made-up texts."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from math import factorial

import pytest

from stockwise.llm import filter_audit

LETTERS = "ABCDE"


def failures(rows):
    """Per row, the letters of the filters that it fails."""
    result = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = text.encode().split()
        upper = sum("A" <= c <= "Z" for c in text)
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        result.append({letter for letter, failed in zip(LETTERS, (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * upper > 10 * len(text),
            any(c in "#$%&*|" for c in text), earlier), strict=True) if failed})
    return result


def audit_by_hand(rows, labels):
    quality, toxic = ({i: 1 for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    failed, counts, shapley = failures(rows), Counter(), Counter()
    parts = {r[2] or "" for r in rows}
    for order in map("".join, permutations(LETTERS)):
        for (doc_id, _, lang), fails in zip(rows, failed, strict=True):
            gone = False
            for step, letter in enumerate(order, 1):
                key = (lang or "", order, step)
                hit = letter in fails and not gone
                counts[key, "redundant"] += letter in fails and gone
                counts[key, "unique_fails"] += fails == {letter}
                counts[key, "removed"] += hit
                counts[key, "good_lost"] += hit and quality.get(doc_id, 0)
                counts[key, "toxic_lost"] += hit and toxic.get(doc_id, 0)
                shapley[lang or "", letter] += hit
                gone |= letter in fails
                counts[key, "kept"] += not gone
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {(p, o, s): (*(counts[(p, o, s), n] for n in names), shapley[p, o[s - 1]])
            for p in parts for o in map("".join, permutations(LETTERS)) for s in range(1, 6)}


def make_rows():
    varied = lambda k, n=120: " ".join(f"w{k}x{i}" for i in range(n))
    texts = [varied(0), varied(0), varied(0), varied(1), varied(1) + " #", varied(2).upper(), "Short Text", "Short Text", "a b " * 90,
             "", None, " \x1c " + varied(3, 99), varied(3, 98) + "\x0b\x0cz\ty", "É" * 300, "AB" + "c" * 18, varied(0), varied(5)]
    rows = [(i, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(texts)]
    # Repeated rows, an id with two texts, and rows without an id.
    return [*rows, rows[0], rows[0], rows[6], (3, "Short Text", "en"), (None, varied(0), "en"), (None, "Short Text", None), (None, None, None)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_audit_equals_applying_every_order(spark, shuffled):
    rows = make_rows()
    labels = [(0, 1, 0), (1, 1, 1), (5, 0, 1), (6, 1, None), (9, 1, 1), (77, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS mask", "'x' AS part", "2 AS good")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    if shuffled:
        docs = docs.repartition(5, "text")
    found = filter_audit.audit_orders(filter_audit.failure_cells(docs, marks), LETTERS).collect()
    assert len(found) == 3 * factorial(5) * 5
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == audit_by_hand(rows, labels)


def test_empty_tables_and_other_numbers_of_filters(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_cells(docs, marks), LETTERS).count() == 0
    cells = spark.createDataFrame([("", 3, 5, 1, 0), ("", 0, 2, 0, 0)], "part string, mask int, documents long, good long, toxic long")
    found = {(r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["shapley"])
             for r in filter_audit.audit_orders(cells, "XY").collect()}
    assert found == {("XY", 1): (2, 5, 0, 5), ("XY", 2): (2, 0, 5, 5), ("YX", 1): (2, 5, 0, 5), ("YX", 2): (2, 0, 5, 5)}
