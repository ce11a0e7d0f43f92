"""Fill-in-the-middle training texts, edited as piece tables.

A document is a list of descriptors, each a range of one of two buffers that
never change: the document's text and the sentinels.  Cutting splits
descriptors, arranging permutes them and hashing reads through them, so no step
copies a text until the result is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table

SENTINELS = "<P><S><M>"
PREFIX, SUFFIX, MIDDLE = ("sentinels", 0, 3), ("sentinels", 3, 6), ("sentinels", 6, 9)
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Characters hashed at a time.
BLOCK = 1 << 20

# Where the document's parts (0 prefix, 1 middle, 2 suffix) and their sentinels stand in each form.
PARTS = (PREFIX, MIDDLE, SUFFIX)
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a buffer."""

    buffer: str
    start: int
    end: int


class PieceTable:
    """A text as ranges of immutable buffers."""

    def __init__(self, text: str, pieces: Iterable[Piece] | None = None):
        self.buffers = {"text": text, "sentinels": SENTINELS}
        self.pieces = [Piece("text", 0, len(text))] if pieces is None else list(pieces)

    def cut(self, *positions: int) -> PieceTable:
        """Split descriptors so that one begins at each position (ascending); a repeated position gives an empty one."""
        pieces, at, left = [], 0, list(positions)
        for piece in self.pieces:
            start, length = piece.start, piece.end - piece.start
            while left and left[0] <= at + length:
                middle = piece.start + left.pop(0) - at
                pieces.append(piece._replace(start=start, end=middle))
                start = middle
            pieces.append(piece._replace(start=start))
            at += length
        return PieceTable(self.buffers["text"], pieces)

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The descriptors in another order; those left out of ``order`` are dropped."""
        return PieceTable(self.buffers["text"], (self.pieces[i] for i in order))

    def marked(self, sentinels: Sequence[tuple[str, int, int]]) -> PieceTable:
        """A sentinel's descriptor before each of the table's own."""
        pairs = zip(sentinels, self.pieces, strict=True)
        return PieceTable(self.buffers["text"], (p for mark, piece in pairs for p in (Piece(*mark), piece)))

    def text(self) -> str:
        return "".join(self.buffers[b][start:end] for b, start, end in self.pieces)

    def sha256(self) -> str:
        """Lower-case hex digest of the text in UTF-8, read a block at a time."""
        digest = hashlib.sha256()
        for buffer, start, end in self.pieces:
            for at in range(start, end, BLOCK):
                digest.update(self.buffers[buffer][at:min(at + BLOCK, end)].encode())
        return digest.hexdigest()


def choose_cuts(seed: str, text: str) -> tuple[str, int, int]:
    """Form and the two cuts of a text, drawn from a seed of 32 or more hex digits.

    A text that is empty or holds a sentinel stays plain, as do a tenth of the others.
    """
    first, second, plain, suffix_first = (int(seed[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(SENTINELS[a:b] in text for _, a, b in PARTS):
        return "plain", 0, 0
    form = "spm" if suffix_first % 100 < SUFFIX_FIRST_PERCENT else "psm"
    return form, *sorted((first % (len(text) + 1), second % (len(text) + 1)))


def infill(text: str, form: str, first: int, second: int) -> PieceTable:
    """The text cut at two positions, with its parts in the order of ``form`` and a sentinel before each."""
    table = PieceTable(text)
    if form == "plain":
        return table
    order = FORMS[form]
    return table.cut(first, second).arranged(order).marked([PARTS[i] for i in order])


def restore(output: str, form: str) -> PieceTable:
    """The original text, from an infilled one: cut at its sentinels and put back by the inverse order."""
    table = PieceTable(output)
    if form == "plain":
        return table
    order, cuts, end = FORMS[form], [], 0
    for part in order:
        _, a, b = PARTS[part]
        start = output.index(SENTINELS[a:b], end)
        end = start + b - a
        cuts += [start, end]
    # Pieces: nothing, then a sentinel and a part in turn.
    return table.cut(*cuts).arranged([2 + 2 * order.index(part) for part in range(3)])


def infill_documents(docs: DataFrame) -> DataFrame:
    """Turn documents into fill-in-the-middle texts.

    Per row: doc_id, n (characters), form (plain, psm or spm), prefix_chars and middle_chars (null if
    plain), output (the training text) and output_sha256.  Cuts are drawn from the doc_id; rows without
    one share their draws.  A null text is empty and stays plain.  Repeated rows give equal results and
    other columns are ignored.  A text is handled whole and takes a few times its size of memory.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    def infilled(seeds: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for seed, text in zip(seeds, texts, strict=True):
            form, first, second = choose_cuts(seed, text)
            table = infill(text, form, first, second)
            cuts = (None, None) if form == "plain" else (first, second - first)
            rows.append((len(text), form, *cuts, table.text(), table.sha256()))
        result = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
        return result.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    seed = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", infilled(seed, F.coalesce("text", F.lit(""))).alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The original text (fields text and sha256), from an infilled text and its form."""
    @F.pandas_udf("text string, sha256 string")
    def put_back(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        tables = [restore(*row) for row in zip(outputs, forms, strict=True)]
        return pd.DataFrame({"text": [t.text() for t in tables], "sha256": [t.sha256() for t in tables]}, dtype=object)

    return put_back(output, form)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, by digest, with digests of the texts restored from them."""
    made = infill_documents(corpus_table(spark, data_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       restored(F.col("output"), F.col("form"))["sha256"].alias("restored_sha256"))
