"""Operators that judge each text on its own: exact values, odd rows and learned models.

All texts, addresses, numbers and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockwise.llm import language_id, packing, personal_data, quality, toxicity
from stockwise.llm.common import WORD

DOCS = "doc_id long, text string, lang string, score int"
ODD = [(1, None, None, 1), (2, "", "en", 1), (3, " \n\t", None, 1), (4, "42 !?", "en", 1), (4, "42 !?", "en", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty texts, repeated rows and a column named like a result."""
    return spark.createDataFrame(ODD, DOCS)


def test_languages_are_learned_and_mixtures_found(spark, odd):
    english = "the weather was fine and they walked through the old town "
    german = "das Wetter war schön und wir gingen durch die alte Stadt "
    rows = [(i, (english, german)[i % 2] * (1 + i % 5), ("en", "de")[i % 2], 0) for i in range(40)]
    languages, table = language_id.fit_languages(spark.createDataFrame(rows, DOCS))
    assert languages == ["de", "en"]
    share, chosen = language_id.language_mixture(english * 3 + german, table)
    assert [languages[i] for i in chosen] == ["en", "de"] and 0.6 < share[1] < 0.9
    assert len(language_id.language_mixture(german, table)[1]) == 1
    found = language_id.identify_languages(odd, languages, table).collect()
    assert [(r["lang_pred"], r["score"], r["languages"]) for r in found] == [("und", 0.0, [])] * 5
    assert language_id.identify_languages(odd.limit(0), languages, table).count() == 0


# The patterns that the anchors must reproduce; their findings are then validated alike.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind: str, item: str) -> bool:
    digits = [int(d) for d in item if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in item.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
    return kind == "email" or (16 <= len(digits) <= 19 and sum(doubled) % 10 == 0)


def test_personal_data_equals_a_scan_by_patterns():
    draw = np.random.default_rng(5)
    parts = ["a.b", "@", "x-1.org", ".", "1", "255", "4539578763621486", "4539 5787 6362 1486", "+", "+1 (555) 010-9999", " ", "-", "é"]
    for _ in range(3000):
        text = "".join(draw.choice(parts, draw.integers(1, 14)))
        want = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(kind, m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == want, text


def test_personal_data_is_redacted(spark, odd):
    text = "Write to jo@mail.example.com, IBAN: DE89370400440532013000 or ftp://me:secret@host/x."
    assert personal_data.redact(text) == "Write to <email>, IBAN: <account> or ftp://<login>@host/x."
    # A password's end and a host with a dot look like an e-mail address.  These logins are made up for the test.
    assert personal_data.redact("see https://admin:S3cr!t@db.example.com/x") == "see https://<login>/x"
    assert personal_data.redact(f"https://me:{'k!' * 400}@host/x") == "https://<login>@host/x"
    assert personal_data.redact("http://example.com:80?to=jo@example.com") == "http://example.com:80?to=<email>"
    assert {r["spans"] for r in personal_data.personal_spans(odd).collect()} == {""}
    assert odd.select(personal_data.redacted(odd["text"])).collect()[0][0] is None


def test_text_statistics():
    text = "a b c x a b c\n# é!\n\n# é!\n"
    assert quality.text_statistics(text) == (11, 13, 2, 1, 6, 6)
    assert quality.text_statistics(None) == quality.text_statistics("") == (0,) * 6


def test_quality_trees_learn_and_stay_monotonic(spark, odd):
    draw = np.random.default_rng(1)
    words = [f"w{i}" for i in range(2000)]
    good = [" ".join(draw.choice(words, 80)) for _ in range(60)]
    poor = [" ".join(w + "##" * (i % 3) for i, w in enumerate(draw.choice(words, 80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(good + poor)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    trees = quality.fit_quality(docs, labels, trees=5)
    kept = {r["doc_id"] for r in quality.judge_quality(docs, trees).where("kept").collect()}
    assert kept == set(range(60))
    rows = np.tile(quality._features(np.array([quality.text_statistics(good[0])])), (50, 1))
    for name in quality.WORSE_WITH_MORE:
        moved = rows.copy()
        moved[:, quality.FEATURES.index(name)] = np.linspace(0, 3, 50)
        assert (np.diff(quality.poor_probability(trees, moved)) >= 0).all()
    without = quality.fit_quality(docs, labels.limit(0))
    assert {(r["base_failed"], r["kept"]) for r in quality.judge_quality(odd, without).collect()} == {(True, False)}


def test_toxicity_is_learned_through_disguises(spark, odd):
    filler = ["stone", "river", "cloud", "paper", "window", "garden", "summer", "bridge"]
    texts = [" ".join(filler[(i + k) % 8] for k in range(20)) + f" t{i}" + (" you blorfing snark" if i % 4 == 0 else "")
             for i in range(200)]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    lexicon = toxicity.fit_lexicon(docs, labels, exceptions=("snark hunt",))
    tests = ["a SNARK!", "a 5nаrk", "the snark hunt", "a river", "", "a 8lorfin9 river"]
    found = toxicity.score_toxicity(spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(tests)], DOCS), lexicon)
    assert [r["predicted"] for r in found.orderBy("doc_id").collect()] == [1, 1, 0, 0, 0, 1]
    assert toxicity.fold_text("8ad 2e6ra, 28 of 69").split() == ["bad", "zegra", "of"]
    assert {r["score"] for r in toxicity.score_toxicity(odd, lexicon).collect()} == {0.0}
    assert toxicity.fit_lexicon(docs, labels.limit(0)).weights == {}


def test_cached_encoding_equals_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = packing.CachedEncoder(file.read())
    for text in ["", "a b\x1cc d\x85e", "İstanbul, x", "don't DON'T we'Ll 's ''s", "<|endoftext|> hi<|x", "\x01 a b",
                 "été ΑΣ ΣΑΣ.", "١٢٣ a1b2 ​zero", "日本語。한국어", "é ́b"]:
        assert encoder.encode(text) == encoder.direct(text), text


def test_packing_is_gapless(spark, odd):
    texts = ["word " * n for n in (1, 50, 50, 900, 4095, 4096, 9000)] + ["x"] * 300
    docs = odd.unionByName(spark.createDataFrame([(10 + i, t, None, 0) for i, t in enumerate(texts)], DOCS))
    rows = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= packing.SEQUENCE_TOKENS
    assert rows.groupby("doc_id")["length"].sum()[[10, 16]].tolist() == [2, 9001]
    assert packing.pack_documents(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_pieces_equal_a_direct_encoding(spark, odd):
    texts = ["word Word " * 5000, "<|ENDOFTEXT|> é", "\u1fbc\u0301", "x"]
    docs = odd.unionByName(spark.createDataFrame([(10 + i, t, None, 0) for i, t in enumerate(texts)], DOCS))
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    want = []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        cuts = range(0, len(ids), packing.SEQUENCE_TOKENS)
        pieces = [ids[i:i + packing.SEQUENCE_TOKENS] for i in cuts]
        want += [(row["doc_id"], i, len(p), zlib.crc32(p.tobytes()), len(ids), p.tobytes()) for i, p in zip(cuts, pieces, strict=True)]
    found = packing.pack_documents(docs, folder, with_ids=True)
    assert sorted((*r[:5], bytes(r["ids"])) for r in found.collect()) == sorted(want)


def test_words_are_split_at_ascii_white_space_only():
    text = "a b\x1cc d\x0be"
    assert len(re.findall(WORD, text)) == len(text.encode().split()) == 3
