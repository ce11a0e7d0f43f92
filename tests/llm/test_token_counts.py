"""Token counts for every context limit, against direct sums; the texts are made up."""

from __future__ import annotations

import os

from stockwise.llm import token_counts


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 3, 3, 8, 20]
    docs = spark.createDataFrame([(None if i == 0 else "word " * n, i) for i, n in enumerate(lengths)], "text string, tokens int")
    histogram = token_counts.length_histogram(docs, os.environ["TOKENIZER_DIR"])
    for row in token_counts.context_limits(histogram).collect():
        limit = row["context_limit"]
        assert row["documents"] == lengths.count(limit) and row["longer"] == sum(n > limit for n in lengths)
        assert row["tokens_kept"] == sum(min(n, limit) for n in lengths) and row["tokens_total"] == sum(lengths)
        assert abs(row["share_whole"] - sum(n <= limit for n in lengths) / 7) < 1e-12
    assert token_counts.context_limits(histogram.limit(0)).count() == 0
