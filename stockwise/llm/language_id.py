"""Language identification by multilingual mixture inference.

Each language is a distribution over hashed character trigrams.  A document is
a mixture of languages: expectation-maximisation estimates the proportions, and
a penalised likelihood decides which languages the document really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import bounded_sample, corpus_table, fold_of

UNDETERMINED = "und"
BUCKETS = 1 << 14
FOLDS, HELD_OUT_FOLD = 4, 2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed letter trigrams, word edges included; None if the text has no letter."""
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return None
    points = np.pad(np.where(is_letter, points, 0), 1)
    middle = points[1:-1]
    grams = points[:-2] * np.uint32(0x9E3779B1) ^ middle * np.uint32(0x85EBCA6B) ^ points[2:] * np.uint32(0xC2B2AE35)
    grams ^= grams >> np.uint32(15)
    return np.bincount(grams[is_letter] % np.uint32(BUCKETS), minlength=BUCKETS)


def fit_languages(labelled: DataFrame, max_rows: int = 10_000) -> tuple[list[str], np.ndarray]:
    """Trigram probabilities per language, learned from rows with ``doc_id``, ``text`` and ``lang``.

    Fitted on a sample of about ``max_rows`` labelled rows.  Returns the languages, sorted,
    and a matrix of BUCKETS rows with one column per language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = np.zeros(BUCKETS, np.int64)
                for text in rows["text"]:
                    counts = trigram_counts(text)
                    if counts is not None:
                        total += counts
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    known = labelled.where(F.col("lang").isNotNull())
    counts = (bounded_sample(known, "doc_id", max_rows).select("text", "lang")
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    for j, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["bucket"].to_numpy(int), j] += own["n"].to_numpy(float)
    return languages, table / table.sum(axis=0)


def _mixture(counts: np.ndarray, likelihood: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Proportions that expectation-maximisation finds, and their log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(steps):
        share = share * ((counts / (likelihood @ share)) @ likelihood) / total
    return share, float(counts @ np.log(likelihood @ share))


def language_mixture(text: str | None, table: np.ndarray, penalty: float = 4.0,
                     steps: int = 10) -> tuple[np.ndarray | None, list[int]]:
    """Proportion of each language, and the positions of the languages selected, largest first.

    A further language is selected as long as it raises the log-likelihood by more than
    ``penalty`` times the logarithm of the number of trigrams.
    """
    counts = trigram_counts(text)
    if counts is None or not table.shape[1]:
        return None, []
    used = np.flatnonzero(counts)
    counts, likelihood = counts[used].astype(float), table[used]
    share, _ = _mixture(counts, likelihood, steps)
    order = np.argsort(-share, kind="stable")
    cost = penalty * np.log(counts.sum() + 1)
    best = float(counts @ np.log(likelihood[:, order[0]]))
    size = 1
    while size < len(order) and share[order[size]] > 0.01:
        _, gained = _mixture(counts, likelihood[:, order[:size + 1]], steps)
        if gained - best <= cost:
            break
        best, size = gained, size + 1
    return share, [int(i) for i in order[:size]]


def identify_languages(docs: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score, languages.

    ``lang_pred`` is the language with the largest proportion and ``score`` that proportion;
    ``languages`` lists the selected set.  A text that is null or has no letter, or a model
    without languages, gives ``und``, 0 and an empty list.  Repeated rows each get their result;
    other columns of ``docs`` are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                share, chosen = language_mixture(text, table)
                rows.append((languages[chosen[0]], min(1.0, float(share[chosen[0]])), [languages[i] for i in chosen])
                            if chosen else (UNDETERMINED, 0.0, []))
            found = pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    return docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, lang_pred string, score double, languages array<string>")


def language_of(text: Column, languages: list[str], table: np.ndarray) -> Column:
    """The main language of a text column; null for a text that is null or has no letter.

    A model without languages gives ``und`` for every other text.
    """
    def name(text: str | None) -> str | None:
        if not languages:
            return None if trigram_counts(text) is None else UNDETERMINED
        chosen = language_mixture(text, table)[1]
        return languages[chosen[0]] if chosen else None

    @F.pandas_udf("string")
    def main_language(texts: pd.Series) -> pd.Series:
        return pd.Series([name(text) for text in texts], dtype=object)

    # Marked so that a filter on the result does not evaluate it a second time.
    return main_language.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = corpus_table(spark, data_dir)
    model = fit_languages(docs.where(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD))
    return identify_languages(docs, *model).select(
        "doc_id", (fold_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score", "languages")
