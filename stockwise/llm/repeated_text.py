"""Removing text that repeats, by comparing windows around sampled anchors.

Every byte covered by a string of 200 bytes that also starts elsewhere goes.
Sorting all positions at growing prefix lengths would write a rank of eight
bytes for every byte of the corpus, several times.  Instead, each 200-byte
window is represented by its anchor, the 32-byte string of least hash inside
it; equal windows have equal anchors at equal offsets.  Spark groups the anchors
by rank (a hash of the string), drops unique ones, and ranks the windows of the
others again by longer strings, until they are unique or the length reaches 200.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table
from stockwise.llm.hashing import RangeHasher
from stockwise.session import new_output_path, write_parquet

LENGTH, ANCHOR = 200, 32
# How many neighbouring windows share a rank in the second and third round; in the first, all with one anchor do.
WIDTHS = (16, 1)

# Windows of one anchor: it lies `low` to `high` bytes after their starts.  `core` is the rank of what
# equal windows must share, `whole` that of all their text together.
NODES = "doc_id long, anchor int, low int, high int, core long, whole long"


def anchored_windows(hasher: RangeHasher, size: int) -> tuple[np.ndarray, ...]:
    """anchor, low and high of each run of windows with one anchor, in a text of ``size`` bytes (LENGTH at least)."""
    starts = np.arange(size - ANCHOR + 1)
    # Least hash first, then leftmost.
    order = hasher(starts, starts + ANCHOR) >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    width, windows = LENGTH - ANCHOR + 1, size - LENGTH + 1
    blocks = np.pad(order, (0, -len(order) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(onward[:windows], up_to[width - 1:width - 1 + windows]) & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], windows) - 1
    return anchor[first], anchor[first] - last, anchor[first] - first


def _ranked(hasher: RangeHasher, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> list[np.ndarray]:
    """Split runs of windows at multiples of ``width`` and rank each part."""
    parts = high // width - low // width + 1
    turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    anchor, low, high = (np.repeat(x, parts) for x in (anchor, low, high))
    least = (low // width + turn) * width
    most = np.minimum(least + width - 1, LENGTH - ANCHOR)
    core = hasher(anchor - least, anchor - most + LENGTH)
    low, high = np.maximum(low, least), np.minimum(high, most)
    whole = hasher(anchor - high, anchor - low + LENGTH)
    return [anchor, low, high, core.view(np.int64), whole.view(np.int64)]


def _node_rows(doc_ids: pd.Series, ranked: list[list[np.ndarray]]) -> pd.DataFrame:
    """One table of the ranked runs of many documents."""
    counts = [len(own[0]) for own in ranked]
    columns = [np.concatenate(parts) for parts in zip(*ranked, strict=True)] if ranked else [[]] * 5
    return pd.DataFrame(dict(zip(("doc_id", "anchor", "low", "high", "core", "whole"),
                                 (np.repeat(doc_ids.to_numpy(), counts), *columns), strict=True)))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ranked = []
        for text in batch["text"]:
            data = (text or "").encode()
            if len(data) >= LENGTH:
                hasher = RangeHasher(data)
                ranked.append(_ranked(hasher, *anchored_windows(hasher, len(data)), width=LENGTH))
            else:
                ranked.append([np.empty(0, np.int64)] * 5)
        yield _node_rows(batch["doc_id"], ranked)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, first, end in zip(*(batch[c] for c in ("doc_id", "text", "first", "end")), strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, end, -1)
            removed = np.cumsum(edges[:-1]) > 0
            kept = data[~removed].tobytes()
            rows.append((doc_id, len(data), int(removed.sum()), int((np.diff(removed.astype(int), prepend=0) == 1).sum()),
                         hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut what repeats out of every text.

    Returns two tables.  The first has a row per row of ``docs`` (doc_id, text): doc_id, n_bytes,
    n_removed, n_spans, kept_sha256.  The second has doc_id and kept, the remaining text, of the
    documents that lost something; characters cut in half are left out there.  A null text counts
    as empty.  Repeated rows are copies of each other.  Other columns are ignored.
    """
    save = lambda table, kind: write_parquet(table, new_output_path(docs.sparkSession, kind))
    nodes = save(docs.select("doc_id", "text").mapInPandas(_scan, NODES), "anchors")
    texts, spans = None, []
    for width in (*WIDTHS, None):
        # Written first, so that Spark can split the join on a core that very many windows share.
        again = save(nodes.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
        alike = save(nodes.join(again, "core", "left_semi"), "alike")
        if texts is None:
            # Only documents with a repeated anchor are looked at again.
            texts = save(docs.select("doc_id", "text").join(alike.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")
        found = F.struct((F.col("anchor") - F.col("high")).alias("first"), (F.col("anchor") - F.col("low") + LENGTH).alias("end"))
        if width is None:
            spans.append(alike.select("doc_id", found.alias("span")))
            break
        copied = save(alike.groupBy("whole").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "anchor", "low", "high", "core")).alias("first")).where("n > 1"), "copied")
        spans.append(alike.join(copied.select("whole"), "whole", "left_semi").select("doc_id", found.alias("span")))
        unsure = save(alike.join(copied.select("whole"), "whole", "left_anti")
                      .select("doc_id", "anchor", "low", "high", "core"), "unsure")
        # What is settled stays in the comparison by one copy, where it may match something unsettled.
        settled = copied.select("first.*").join(unsure.select("core").distinct(), "core", "left_semi")
        runs = (unsure.unionByName(settled).groupBy("doc_id")
                .agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs"))
                .select("doc_id", "runs.anchor", "runs.low", "runs.high"))

        def rank_again(batches: Iterator[pd.DataFrame], width: int = width) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield _node_rows(batch["doc_id"], [
                    _ranked(RangeHasher(text.encode()), *(run.astype(np.int64) for run in runs), width=width)
                    for text, *runs in zip(*(batch[c] for c in ("text", "anchor", "low", "high")), strict=True)])

        nodes = save(texts.join(runs, "doc_id").select("doc_id", "text", "anchor", "low", "high")
                     .mapInPandas(rank_again, NODES), "nodes")
    all_spans = spans[0].unionByName(spans[1]).unionByName(spans[2])
    cut = save(texts.join(all_spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "doc_id")
               .select("doc_id", "text", "spans.first", "spans.end")
               .mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"),
               "cut-texts")
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    none = F.lit(0).cast("long")
    whole = (docs.select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), none.alias("n_removed"),
                         none.alias("n_spans"), F.sha2(data, 256).alias("kept_sha256"))
             .join(cut.select("doc_id").distinct(), "doc_id", "left_anti"))
    return whole.unionByName(cut.drop("kept")), cut.select("doc_id", "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that occur twice."""
    return remove_repeats(corpus_table(spark, data_dir))[0]
