"""Operators that compare documents with each other, against brute force on small tables.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from stockwise.llm import mixing, near_duplicates, repeated_text, top_k
from stockwise.session import new_output_path, write_parquet

DOCS = "doc_id long, text string, lang string, source string, n_chars long, band int"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared passages, nulls, an odd source and a column named like an inner one."""
    draw = np.random.default_rng(3)
    write = lambda n: " ".join("".join(draw.choice(list("aeionrst"), 5)) for _ in range(n))
    base, passage = write(150), write(60)
    edited = [" ".join("edit" if i == 7 * k + 9 else w for i, w in enumerate(base.split())) for k in range(12)]
    texts = [base, base, *edited, write(40) + " " + passage, passage + " é " + write(40), "ab " * 120, "one two", "one two",
             "", None, write(300)]
    return spark.createDataFrame([(i, t, "en", [None, "a", "b"][i % 3], 0, 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def altered(spark):
    """Copies of one text altered a little to a lot, copies of such copies, and one long passage in other texts."""
    draw = np.random.default_rng(11)
    write = lambda n: ["".join(draw.choice(list("aeionrst"), 5)) for _ in range(n)]
    alter = lambda words, n: ["x" + w if r * len(words) < n else w for w, r in zip(words, draw.random(len(words)), strict=True)]
    base = write(200)
    texts = [alter(base, n) for n in range(14) for _ in range(5)]
    texts += [alter(draw.choice(np.array(texts[40:], object)), n) for n in range(1, 5) for _ in range(8)]
    texts += [base[:n] for n in range(130, 200, 5)] + [base[:120] + write(n) for n in range(20, 60, 4)]
    return spark.createDataFrame([(i, " ".join(t), "en", "a", 0, 1) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("table", ["docs", "altered"])
def test_near_duplicates_equal_brute_force(table, request):
    docs, sets = request.getfixturevalue(table), {}
    for r in docs.collect():
        words = (r["text"] or "").split()
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert dict(near_duplicates.near_duplicate_groups(docs).collect()) == group
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_grouped_and_kept(spark):
    write = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(7, write(0)), (None, write(0)), (5, write(0) + " end"), (None, write(0) + " stop"), (None, write(1)),
            (None, write(2)), (None, write(2) + " end"), (9, write(3)), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0, 1) for i, t in rows], DOCS)
    groups = Counter(tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert groups == {(7, 5): 1, (5, 5): 1, (None, 5): 2, (None, None): 4, (9, 9): 1}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [(r["doc_id"], (r["text"] or "").split(" ")[0]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(5, "w0x0"), (None, "w1x0"), (None, "w2x0"), (9, "w3x0"), (None, "")], key=str)
    mix = mixing.mix_sources(docs)
    assert mix.count() == len(rows)
    taken = mixing.take_documents(docs, mix).collect()
    assert sum(len(r["text"].split()) for r in taken) == mix.agg({"taken": "sum"}).first()[0]


def test_dart_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 61, dtype=np.uint64)
    light, heavy = np.full(60, 1.5), np.where(elements > 30, 3.0, 1.5)
    agree = [np.mean(near_duplicates.dart_signature(near_duplicates.mix(elements, k), light)
                     == near_duplicates.dart_signature(near_duplicates.mix(elements, k), heavy)) for k in range(40)]
    assert abs(np.mean(agree) - 90 / 135) < 0.03


def test_repeated_strings_equal_brute_force(docs):
    size = repeated_text.LENGTH
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    want = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[doc_id] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert sum(w[1] > 0 for w in want.values()) >= 16
    assert {r[0]: tuple(r[1:]) for r in repeated_text.remove_repeats(docs)[0].collect()} == want
    assert repeated_text.remove_repeats(docs.limit(0))[0].count() == 0


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), "en", [None, "b", "a", "big", "big", "big"][i % 6], 0, 1) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9000, None, "en", "a", 0, 1)], DOCS)
    mix = mixing.mix_sources(docs).toPandas()
    assert len(mix) == 1501 and (mix["taken"] <= 2 * mix["size"]).all()
    by_source = mix.groupby("target").agg(size=("size", "sum"), taken=("taken", "sum"), longest=("size", "max"))
    assert (abs(by_source["taken"] - by_source.index) < by_source["longest"]).all()
    assert (mix["taken"] % mix["size"].clip(lower=1) == 0).all()
    assert abs(by_source.index.to_numpy().sum() - 1.5 * mix["size"].sum()) < 1e-6
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert again.sort_values("doc_id").reset_index(drop=True).equals(mix.sort_values("doc_id").reset_index(drop=True))
    taken = mixing.take_documents(docs, mixing.mix_sources(docs))
    assert taken.columns == docs.columns
    assert sum(len(r["text"].split()) for r in taken.collect()) == mix["taken"].sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_sources_give_whole_texts(spark):
    docs = spark.createDataFrame([(i, f"t{i} " + "w " * (i % 7), "en", f"site{i}", 0, 1) for i in range(600)], DOCS)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    taken = mixing.take_documents(docs, mixing.mix_sources(docs)).collect()
    assert all(r["text"] == texts[r["doc_id"]] for r in taken)
    # Fractions are drawn with their own probability, so all sources together come close to their targets.
    words = sum(len(text.split()) for text in texts.values())
    assert abs(sum(len(r["text"].split()) for r in taken) - 1.5 * words) < 0.05 * words


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 16)
    draw = np.random.default_rng(2)
    vectors = [draw.normal(size=6).tolist() for _ in range(700)]
    vectors[100:160] = [vectors[0]] * 60
    odd = [(800, None), (900, [1.0, None]), (901, [float("nan")]), (902, [float("inf")]), (903, [])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    want = []
    for q in range(0, 700, 100):
        score = whole @ whole[q]
        order = [v for v in np.lexsort((np.arange(700), -score)) if v != q][:10]
        want += [(q, i + 1, v, score[v]) for i, v in enumerate(order)]
    quantised = write_parquet(top_k.quantise(table), new_output_path(spark, "test-vectors"))
    assert sorted(tuple(r) for r in top_k.top_k(quantised, "vec_id % 100 = 0").collect()) == want
    assert top_k.top_k(top_k.quantise(table.limit(0)), "vec_id % 100 = 0").count() == 0


def test_unlabelled_documents_keep_their_texts(spark):
    texts = ["a plain text", "ein Text", "42 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "a", 0, 1) for i, t in enumerate(texts)], DOCS)
    kept = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"]) for r in kept] == [(0, "und"), (1, "und")]


def test_pipeline_stages_keep_the_columns(spark, docs):
    data_dir = os.path.join(new_output_path(spark, "test-corpus"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    stage_docs = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = write_parquet(stage(spark, stage_docs, data_dir), new_output_path(spark, "test-stage"))
        assert stage_docs.columns == docs.columns
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.select("doc_id").distinct().count() == stage_docs.select("doc_id").distinct().count() > 0
