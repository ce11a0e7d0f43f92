"""Exact token counts for every context limit, from a histogram of encoded lengths.

Documents are aggregated by length first.  The histogram has a row per distinct
length, so sums over all longer or shorter documents run over few rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table
from stockwise.llm.packing import TOKENIZER_FILE, shared_encoder


def length_histogram(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """tokens and documents: how many rows of ``docs`` have each encoded length; a null text has none."""
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            yield pd.DataFrame({"tokens": [len(encoder.encode(text or "")) // 4 for text in batch["text"]]}, dtype="int64")

    return docs.select("text").mapInPandas(measure, "tokens long").groupBy("tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length keeps.

    Per length: context_limit, documents (of just that length), longer (documents cut by the limit),
    share_whole (of all documents, those not cut, so its first row at 0.5 or more is the median),
    tokens_kept (with longer documents cut to the limit) and tokens_total.
    """
    longer = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("tokens") * F.col("documents")
    cut, beyond = (F.coalesce(F.sum(c).over(longer), F.lit(0)) for c in (F.col("documents"), tokens))
    total = F.sum(tokens).over(everything)
    return histogram.select(
        F.col("tokens").alias("context_limit"), "documents", cut.alias("longer"),
        (1 - cut / F.sum("documents").over(everything)).alias("share_whole"),
        (total - beyond + cut * F.col("tokens")).alias("tokens_kept"), total.alias("tokens_total"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return context_limits(length_histogram(corpus_table(spark, data_dir), os.environ["TOKENIZER_DIR"]))
