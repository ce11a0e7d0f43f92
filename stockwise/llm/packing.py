"""Packing tokenised documents into training sequences, shortest pack first.

Documents longer than a sequence are cut; every other one stays whole.  Only
the histogram of piece lengths reaches the driver.  There lengths are placed
from the longest down, each into the packs with the most room left, which gives
packing patterns and how often each occurs.  A piece finds its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwise.llm.common import corpus_table
from stockwise.session import new_output_path, write_parquet

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

# Token ids handed back to Spark at a time.
LOT_BYTES = 4 << 20

# A character that the tokenizer encodes as one token of its own; it parts words encoded together.
MARK = "\x01"


class CachedEncoder:
    """Encodes texts as the tokenizer does, remembering the ids of words seen before.

    The tokenizer treats the parts between white space on their own, so a text's ids are
    those of its words in a row.  Ids are bytes: little-endian unsigned 32-bit integers.
    """

    # Frequent words come early, so the words met first are the ones worth keeping.
    MAX_WORDS = 600_000

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark = np.frombuffer(self.direct(MARK), "<u4")[0]
        self.words: dict[bytes, bytes] = {}

    def direct(self, text: str) -> bytes:
        """The ids of a text, straight from the tokenizer."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The same ids, by way of the remembered words."""
        if MARK in text:
            return self.direct(text)
        # Fewer words to remember; the tokenizer composes and lowers letters too, but this letter regardless
        # of its place, and only after it has looked for special tokens such as <|endoftext|>.
        if "Σ" not in text and "<|" not in text:
            lowered = normalize("NFC", text).lower()
            # A lowered letter may take up an accent that the capital could not; the tokenizer doesn't compose again.
            text = lowered if is_normalized("NFC", lowered) else text
        words = text.encode().split()
        new = list(set(words).difference(self.words))
        if new:
            ids = self.direct(f" {MARK} ".join(word.decode() for word in new) + f" {MARK}")
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark)).tolist()
            starts = [0, *(end + 4 for end in ends)]
            self.words.update((word, ids[a:b]) for word, a, b in zip(new, starts, ends, strict=False))
        found = b"".join(map(self.words.__getitem__, words))
        if len(self.words) > self.MAX_WORDS:
            for word in new:
                del self.words[word]
        return found


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> CachedEncoder:
    return CachedEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_dir: str, with_ids: bool = False) -> DataFrame:
    """Every document's tokens, cut into pieces of at most one sequence.

    Per piece: doc_id, start (tokens before it), length, ids_crc32, doc_tokens and, on request,
    ids (little-endian unsigned 32-bit integers).  Each document ends with an end token, which
    is all that a null or empty text has.
    """
    # The file is read here and travels with the tasks, so executors need no copy of it.
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    step = 4 * SEQUENCE_TOKENS
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                ids = encoder.encode(text or "") + end
                for at in range(0, len(ids), step):
                    piece = ids[at:at + step]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *[piece] * with_ids))
                size += len(ids)
                # Results leave in small lots, however long the texts of a batch are.
                if size > LOT_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids)


def plan_packs(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Place the lengths of a histogram into packs of at most ``room`` tokens.

    Each row gives the places of one length in one packing pattern: pieces of that length with
    ranks from ``rank`` on go, ``each`` to a sequence, to the sequences from ``sequence`` on,
    where they begin at ``offset``.  Rows are sorted by length and rank.
    """
    # Packs alike: room left (negated, so the emptiest comes first), a tie-breaker, their number, lengths held.
    packs: list[tuple[int, int, int, tuple[tuple[int, int], ...]]] = []
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                space, _, count, held = heapq.heappop(packs)
            else:
                space, count, held = -room, left, ()
            used = min(left, count)
            if used < count:
                heapq.heappush(packs, (space, made, count - used, held))
                made += 1
            # As many of this length as fit and remain, if these packs stay the emptiest throughout.
            each = 1 if packs and packs[0][0] < space + length else max(1, min(-space // length, left // used))
            heapq.heappush(packs, (space + each * length, made, used, (*held, (length, each))))
            made += 1
            left -= used * each
    rows, next_rank, sequence = [], dict.fromkeys(histogram, 0), 0
    for _, _, count, held in sorted(packs):
        offset = 0
        for length, each in held:
            rows.append((length, next_rank[length], each, sequence, offset))
            next_rank[length] += count * each
            offset += length * each
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame) -> DataFrame:
    """Add sequence_id and offset to a table of pieces (doc_id, start, length, other columns).

    Pieces of one length are ranked within buckets, so no length is ranked in one task however
    common it is.  ``pieces`` is read several times and should be a written table.
    """
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packs(histogram)
    starts = (plan["length"].to_numpy(np.int64) << 48) + plan["rank"].to_numpy(np.int64)
    rank, each, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("rank", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, own_rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, (length.to_numpy() << 48) + own_rank.to_numpy(), side="right") - 1
        turn = own_rank.to_numpy() - rank[row]
        return pd.DataFrame({"sequence_id": sequence[row] + turn // each[row],
                             "offset": offset[row] + turn % each[row] * length.to_numpy()})

    buckets = max(64, sum(histogram.values()) // 100_000)
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = (keyed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
              .select("length", "bucket", (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
                      .alias("before")))
    in_bucket = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start")) - 1
    return (keyed.withColumn("in_bucket", in_bucket).join(before, ["length", "bucket"])
            .withColumn("place", place("length", F.col("in_bucket") + F.col("before")))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack them into sequences; one row per piece.

    Repeated rows are packed once each; other columns are ignored.  The tokenizer's folder
    defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], with_ids)
    return pack(write_parquet(pieces, new_output_path(docs.sparkSession, "token-pieces")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed training sequences."""
    return pack_documents(corpus_table(spark, data_dir))
