"""Finding personal data by anchor expansion.

An Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, URL
schemes and words that announce an account number.  At each anchor a small
parser expands to the boundaries of the item and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table

# Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
DOTTED = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A slash ends each part, so no character is read for two schemes.  Digits before a query or fragment are a port.
LOGIN = re.compile(r"://([^\s/@:]++:(?![0-9]{1,5}[?#])[^\s/@]++)@")
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn")
ACCOUNT = re.compile(r"(?: (?:no|No|number|nr|Nr)\b\.?)?[ :#=]{1,3}([A-Z]{0,4}[0-9]++(?:[ -]?(?:[A-Z]{4} ?)?[0-9]++)*)\b")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "at")
    automaton.add_word("+", "plus")
    automaton.add_word("://", "scheme")
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every item, in code points, by kind as in KINDS and then by start.

    E-mail addresses, IPv4 addresses, payment cards (Luhn) and phone numbers are leftmost and
    non-overlapping within their kind.  Logins inside URLs and account numbers after a cue word
    are added unless other items cover them whole; they may overlap those in part.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    if not text:
        return []
    # Where the next item of each kind may start.
    free = dict.fromkeys(("email", "ip", "card", "phone"), 0)
    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at >= free["card"] and (m := CARD.match(text, at)):
                free["card"] = m.end()
                number = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(number) <= 19 and _passes_luhn(number):
                    found["card"].append(m.span())
            if at >= free["ip"]:
                if m := DOTTED.match(text, at):
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                        found["ip"].append(m.span())
                free["ip"] = (m or DIGITS.match(text, at)).end()
        elif anchor == "at":
            before = text[free["email"]:at]
            start = free["email"] + len(before.rstrip(LOCAL_CHARS))
            free["email"] = at + 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                found["email"].append((start, m.end()))
                free["email"] = m.end()
        elif anchor == "plus":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                free["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found["phone"].append(m.span())
        elif anchor == "scheme":
            if m := LOGIN.match(text, at - 2):
                found["login"].append(m.span(1))
        elif (m := ACCOUNT.match(text, at + 1)) and sum(c.isdigit() for c in m[1]) >= 6:
            found["account"].append(m.span(1))
    if found["login"] or found["account"]:
        taken = bytearray(len(text))
        for kind in KINDS:
            if kind not in BASE_KINDS:
                found[kind] = [(s, e) for s, e in found[kind] if not all(taken[s:e])]
            for s, e in found[kind]:
                taken[s:e] = b"1" * (e - s)
    return [(kind, s, e) for kind in KINDS for s, e in found[kind]]


def spans_text(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kind}:{s}:{e}" for kind, s, e in spans)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the count of each base kind, a digest of the base spans, all spans.

    A null or empty text has no spans.  Repeated rows each get their result; other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_spans(text)
                base = [s for s in spans if s[0] in BASE_KINDS]
                rows.append((*(sum(s[0] == kind for s in base) for kind in BASE_KINDS),
                             hashlib.sha256(spans_text(base).encode()).hexdigest(), spans_text(spans)))
            result = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])
            result.insert(0, "doc_id", batch["doc_id"].array)
            yield result

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str | None) -> str | None:
    """The text with every item replaced by its kind in angle brackets; null stays null."""
    parts, end = [], 0
    for kind, s, e in sorted(find_spans(text), key=lambda span: (span[1], -span[2])):
        if s >= end:
            parts += [text[end:s], f"<{kind}>"]
        end = max(end, e)
    return "".join([*parts, text[end:]]) if parts else text


def redacted(text: Column) -> Column:
    """A text column with its personal data replaced."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return replace(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document."""
    return personal_spans(corpus_table(spark, data_dir))
