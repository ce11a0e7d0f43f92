"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs written for letters become plain letters.  An Aho-Corasick
automaton then finds the lexicon's entries, whole words and word beginnings.
Matches inside an exception phrase do not count, and the sum of the weights is
set against the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import bounded_sample, corpus_table, fold_of
from stockwise.session import new_output_path, write_parquet

FOLDS, HELD_OUT_FOLD = 5, 0

# Characters written in place of the letters below them: digits and signs, Cyrillic, Greek.
LOOKALIKES = str.maketrans(
    "013457@$" "авеіјкмнорстухѕԁ" "αβεικνορτυχ",
    "oieastas" "abeijkmhopctyxsd" "abeikvoptux")
# Digits that stand for letters only in a word with letters; elsewhere they part words.
INNER_DIGITS = str.maketrans("2689", "zgbg")
DIGITS_AND_SIGNS = re.compile(r"[0-9@$]++")
# Everything else that is not a letter parts words.
SEPARATORS = str.maketrans(dict.fromkeys("\t\n\r\v\f\u00a0\"!#%&'()*+,-./:;<=>?[\\]^_`{|}~2689«»“”’…", " "))
FOLD = {**SEPARATORS, **LOOKALIKES}

# Harmless phrases that hold words which are abusive elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "circus clown", "pond scum", "sore loser")

STEM_LENGTHS = (4, 5, 6)


class Lexicon(NamedTuple):
    """Weight of each entry, phrases that excuse their matches, and the density that scores one half."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    threshold: float


def _inner_letters(run: re.Match[str]) -> str:
    """A run of digits and signs, with the digits of INNER_DIGITS as letters if it touches a letter."""
    text, (start, end) = run.string, run.span()
    touches = text[max(start - 1, 0):start].isalpha() or text[end:end + 1].isalpha()
    return run[0].translate(INNER_DIGITS) if touches else run[0]


def fold_text(text: str) -> str:
    """The text in plain lower-case letters, with a space at either end."""
    return f" {DIGITS_AND_SIGNS.sub(_inner_letters, text.lower()).translate(FOLD)} "


def _terms(text: str) -> set[str]:
    """Folded words (' word ') and word beginnings (' wor') of a text, once each."""
    words = set(fold_text(text).split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:k]}" for w in words for k in STEM_LENGTHS if len(w) > k}


def build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton | None:
    """Automaton of entries (length, weight) and exceptions (length, None); None for an empty lexicon."""
    if not lexicon.weights:
        return None
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        automaton.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    automaton.make_automaton()
    return automaton


def toxic_density(text: str | None, automaton: ahocorasick.Automaton | None) -> float:
    """Sum of the matched weights over the square root of the length in hundreds of words (1 at least)."""
    if not text or automaton is None:
        return 0.0
    folded = fold_text(text)
    excused, hits = [], {}
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    if not hits:
        return 0.0
    if excused:
        inside = np.zeros(len(folded), bool)
        for start, end in excused:
            inside[start:end] = True
        hits = {start: weight for start, weight in hits.items() if not inside[start]}
    return sum(hits.values()) / max(1.0, folded.count(" ") / 100) ** 0.5


def fit_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_entries: int = 5_000,
                exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the lexicon from labelled documents (columns doc_id and toxic, 0 or 1).

    Entries are terms found in three or more toxic texts of the sample and at least twenty times
    as often there as in clean ones; their weight is the logarithm of that ratio.  The threshold
    is the density that parts the sample best.  Sample and lexicon have stated bounds.
    """
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, rows in batch.groupby("toxic"):
                seen: Counter[str] = Counter()
                for text in rows["text"]:
                    seen.update(_terms(text))
                yield pd.DataFrame({"term": list(seen), "toxic": int(toxic), "n": list(seen.values())})

    chosen = bounded_sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id", max_rows)
    # The sample is bounded, so the documents need not move.  Copies of a text count once.
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .groupBy("text").agg(F.max("toxic").alias("toxic")))
    sample = write_parquet(sample, new_output_path(docs.sparkSession, "toxicity-sample"))
    size = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(size) < 2:
        return Lexicon({}, exceptions, 1.0)
    toxic_n, clean_n = (F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)) for k in (1, 0))
    ratio = (F.col("in_toxic") / size[1]) / ((F.col("in_clean") + 0.5) / size[0])
    found = (sample.mapInPandas(texts, "term string, toxic int, n long")
             .groupBy("term").agg(toxic_n.alias("in_toxic"), clean_n.alias("in_clean"))
             .where((F.col("in_toxic") >= 3) & (ratio >= 20))
             .select("term", F.log(ratio).alias("weight"), "in_toxic")
             .orderBy(F.desc("in_toxic"), "term").limit(max_entries).collect())
    lexicon = Lexicon({row["term"]: row["weight"] for row in found}, exceptions, 1.0)

    def densities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(lexicon)
        for batch in batches:
            yield pd.DataFrame({"density": [toxic_density(t, automaton) for t in batch["text"]], "toxic": batch["toxic"]})

    judged = sample.mapInPandas(densities, "density double, toxic int").toPandas().sort_values("density")
    # Cutting below row i: toxic rows from i on are caught, clean rows before i are left alone.
    toxic = judged["toxic"].to_numpy()
    density = np.append(judged["density"].to_numpy(), np.inf)
    right = np.append(0, np.cumsum(toxic == 0)) / size[0] + np.append(toxic[::-1].cumsum()[::-1], 0) / size[1]
    right[1:-1][density[1:-1] == density[:-2]] = -1
    best = int(right.argmax())
    below = density[best - 1] if best else 0.0
    above = density[best] if np.isfinite(density[best]) else 2 * below + 1
    # Clean texts mostly hold no entry at all, so the cut lies near their side of the gap.
    return lexicon._replace(threshold=max(float(below + (above - below) / 4), 1e-6))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from a score of one half).

    A null or empty text scores 0.  Repeated rows each get their result; other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(lexicon)
        for batch in batches:
            density = np.array([toxic_density(text, automaton) for text in batch["text"]], float)
            scores = density / (density + lexicon.threshold)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": scores, "predicted": (scores >= 0.5).astype(int)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fold."""
    docs = corpus_table(spark, data_dir)
    labels = corpus_table(spark, data_dir, "labels").where(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD)
    return score_toxicity(docs, fit_lexicon(docs, labels)).select(
        "doc_id", (fold_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", "predicted")
