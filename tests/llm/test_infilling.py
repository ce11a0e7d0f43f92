"""Fill-in-the-middle texts against plain string slicing, and as exact round trips; texts are made up."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stockwise.llm import infilling


def sliced(doc_id, text):
    """The expected row, by slices and concatenation."""
    text = text or ""
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    key = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(key[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text, sha(text)
    a, b = min(h1 % (n + 1), h2 % (n + 1)), max(h1 % (n + 1), h2 % (n + 1))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, a, b - a, output, sha(output)


def test_documents_equal_slices_and_are_restored(spark):
    draw = np.random.default_rng(4)
    letters = list("ab é\n\t漢😀<>PSḾ\x00")
    rows = [(i, "".join(draw.choice(letters, draw.integers(0, 40)))) for i in range(500)]
    rows += [(600, None), (601, ""), (602, "a <P> b"), (603, "<S>"), (604, "x<M>"), (605, "<P <S"), (606, "x"), (606, "x"), (None, "no id"),
             (2**62, "long id"), (-5, "negative id"), (700, "é😀 word " * 400_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'y' AS output")
    made = infilling.infill_documents(docs)
    assert sorted(map(tuple, made.collect()), key=str) == sorted((sliced(*r) for r in rows), key=str)
    assert {r[2] for r in made.collect()} == {"plain", "psm", "spm"}
    back = made.select("doc_id", infilling.restored(made["output"], made["form"]).alias("r")).select("doc_id", "r.*")
    want = [(i, t or "", hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
    assert infilling.infill_documents(docs.limit(0)).count() == 0


@given(st.text(), st.lists(st.integers(0, 60), max_size=6), st.randoms())
def test_cuts_and_orders_can_be_undone(text, positions, random):
    cuts = sorted(p for p in positions if p <= len(text))
    table = infilling.PieceTable(text).cut(*cuts)
    assert len(table.pieces) == len(cuts) + 1 and table.text() == text
    order = random.sample(range(len(table.pieces)), len(table.pieces))
    inverse = [order.index(i) for i in range(len(order))]
    assert table.arranged(order).arranged(inverse).text() == text
    # Cutting again, now across descriptors in another order.
    moved = table.arranged(order)
    again = moved.cut(*cuts)
    assert again.text() == moved.text() and len(again.pieces) == len(moved.pieces) + len(cuts)
