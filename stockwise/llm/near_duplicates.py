"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the set of its five-word shingles.  Hashed darts are thrown at
each shingle's region, whose size is its weight; the earliest dart at each
coordinate makes up the signature.  Texts that agree on a band of coordinates
are candidates, and links need an exact similarity of 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table, document_key
from stockwise.llm.hashing import RangeHasher, mix
from stockwise.session import new_output_path, write_parquet

SHINGLE_WORDS, SIMILARITY = 5, 0.8
# A pair of similarity 0.8 shares a band with a probability of 0.9999.
BANDS, BAND_ROWS = 24, 5
# Members of a bucket that all others are compared with, before the rest is compared in pairs.
LEADERS = 3
# A shingle is scarce if at most so many of the texts still compared have it.
SCARCE = 10


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; one shingle if it has fewer words."""
    data = (text or "").encode()
    white = np.isin(np.frombuffer(data, np.uint8), np.frombuffer(b" \t\n\r\v\f", np.uint8))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], white, [True]]).astype(np.int8)))
    if not len(edges):
        return np.empty(0, np.uint64)
    words = RangeHasher(data)(edges[::2], edges[1::2])
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        total = mix(total + words[k:k + count], k)
    return np.unique(total)


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """DartMinHash of a weighted set: agreement of two signatures estimates their weighted Jaccard similarity.

    Darts hit an element's region (one wide, its weight high) in an order of time that depends on
    the element alone.  Only the first moments are played through, until each coordinate is hit.
    """
    limits = np.ones(len(elements))
    if weights is not None:
        # A region is cut into cells of height 1; the last one may be lower.
        cells = np.ceil(weights).astype(int)
        level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        elements = mix(np.repeat(elements, cells) + level.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        limits = np.minimum(1.0, np.repeat(weights, cells) - level)
    until = size * (np.log(size) + 2) / limits.sum()
    uniform = lambda x: (x >> np.uint64(11)) / float(1 << 53)
    wait = lambda x: -np.log1p(-uniform(x))
    first = wait(mix(elements, 1))
    while True:
        early = np.flatnonzero(first <= until)
        turns = np.arange(1, int(until + 8 * until ** 0.5 + 12), dtype=np.uint64)
        darts = mix(elements[early, None] + turns * np.uint64(0xA0761D6478BD642F), 2)
        gaps = wait(mix(darts, 3))
        gaps[:, 0] = first[early]
        time = np.cumsum(gaps, axis=1)
        hit = (time <= until) & (uniform(mix(darts, 4)) < limits[early, None])
        time, darts = time[hit], darts[hit]
        latest_first = np.argsort(-time)
        signature, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
        place = (darts[latest_first] % np.uint64(size)).astype(int)
        signature[place], filled[place] = darts[latest_first], True
        if filled.all():
            return signature
        until *= 2


def _signatures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, no_id, content (a 128-bit hash of the words; null without words), bands."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingles(text)
                if len(own):
                    bands = mix(np.cumsum(mix(dart_signature(own)).reshape(BANDS, BAND_ROWS), axis=1)[:, -1])
                    bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    rows.append((xxhash.xxh3_128_digest(b" ".join(text.encode().split())), bands))
                else:
                    rows.append((None, None))
            signed = pd.DataFrame(rows, columns=["content", "bands"])
            signed.insert(0, "doc_id", batch["doc_id"].array)
            signed.insert(1, "no_id", batch["no_id"].array)
            yield signed

    return docs.select("doc_id", "no_id", "text").mapInPandas(sign, "doc_id long, no_id boolean, content binary, bands array<long>")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts (doc_id, own) are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        result = []
        for one, other in zip(left, right, strict=True):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            result.append(shared >= SIMILARITY * (len(one) + len(other) - shared))
        return pd.Series(result, dtype=bool)

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("own").alias("left")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("own").alias("right")), "b")
            .where(similar("left", "right")).select("a", "b"))


def connected_groups(links: DataFrame) -> DataFrame:
    """doc_id and group (its smallest doc_id) of every document in the links (a, b).

    Labels spread to neighbours and then jump to their own label's label, so the number of
    rounds grows with the logarithm of a group's width.
    """
    save = lambda table: write_parquet(table, new_output_path(links.sparkSession, "groups"))
    edges = save(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = save(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("group")))
    while True:
        heard = edges.join(groups.withColumnRenamed("doc_id", "b"), "b").select(F.col("a").alias("doc_id"), "group")
        spread = (groups.select("doc_id", "group", F.col("group").alias("was"))
                  .unionByName(heard, allowMissingColumns=True)
                  .groupBy("doc_id").agg(F.min("group").alias("near"), F.min("was").alias("was")))
        jump = groups.select(F.col("doc_id").alias("near"), F.col("group").alias("far"))
        spread = save(spread.join(jump, "near").select("doc_id", F.least("near", "far").alias("group"), "was"))
        groups = spread.select("doc_id", "group")
        if spread.where("group <> was").isEmpty():
            return groups


def _mixed(members: DataFrame) -> DataFrame:
    """The members (band, group, other columns) of buckets that hold more than one group, with the largest group."""
    sizes = members.groupBy("band", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
    return members.join(largest.where("groups > 1").select("band", "largest"), "band")


def _pairs_left(members: DataFrame, groups: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be linked although their buckets' leaders have not joined them, directly or through others.

    Two texts share at most their common scarce shingles and all usual ones of the text that has
    fewer.  Only pairs for which that sum allows a link are returned, so copies altered too much
    are not compared with every member of a large group, and no link is lost.
    """
    save = lambda table, kind: write_parquet(table, new_output_path(members.sparkSession, kind))
    placed = save(_mixed(members.join(groups, "doc_id", "left")
                         .select("band", "doc_id", F.coalesce("group", "doc_id").alias("group"))), "split-buckets")
    docs = placed.select("doc_id", "group").distinct()

    @F.pandas_udf("array<long>")
    def numbers(sets: pd.Series) -> pd.Series:
        return sets.map(lambda own: np.frombuffer(own, np.int64))

    single = save(texts.join(docs.select("doc_id").hint("merge"), "doc_id")
                  .select("doc_id", F.explode(numbers("own")).alias("shingle")), "single-shingles")
    counts = single.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= SCARCE)
    scarce = save(single.join(counts, "shingle"), "scarce-shingles")
    profiles = save(docs.join(texts.select("doc_id", (F.octet_length("own") / 8).cast("long").alias("size")), "doc_id")
                    .join(scarce.groupBy("doc_id").agg(F.count("*").alias("scarce")), "doc_id", "left")
                    .withColumn("usual", F.col("size") - F.coalesce("scarce", F.lit(0)))
                    .join(signed.select("doc_id", "bands"), "doc_id").drop("scarce"), "profiles")

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return rows.alias("x"), rows.alias("y")

    def may_link(shared: Column, sizes: Column) -> Column:
        return (1 + SIMILARITY) * shared >= SIMILARITY * sizes - 1e-6

    usual, sizes = F.least("x.usual", "y.usual"), F.col("x.size") + F.col("y.size")
    ends = (F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    one, other = sides(scarce.where("n > 1").select("shingle", "doc_id").join(profiles.drop("bands"), "doc_id"))
    by_scarce = (one.join(other, F.expr("x.shingle = y.shingle and x.doc_id < y.doc_id and x.group <> y.group"))
                 .groupBy(*ends, sizes.alias("sizes"), usual.alias("usual"))
                 .agg(F.count("*").alias("scarce"))
                 .where(may_link(F.col("scarce") + F.col("usual"), F.col("sizes"))))
    # Pairs that need no scarce shingle.  A bucket's largest group meets the others, never itself.
    near = save(_mixed(placed.select("band", "doc_id")
                       .join(profiles.where(F.col("usual") >= SIMILARITY * F.col("size") - 1e-6), "doc_id")), "usual-buckets")
    one, other = sides(near)
    by_usual = (one.where("group <> largest")
                .join(other, F.expr("x.band = y.band and x.group <> y.group and (y.group = y.largest or x.doc_id < y.doc_id)")
                      & may_link(usual, sizes)
                      # Each pair in the first bucket that it shares.
                      & F.expr("array_intersect(x.bands, y.bands)[0] = x.band"))
                .select(*ends))
    return by_scarce.select("a", "b").unionByName(by_usual).distinct()


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and class_id, each with a flag (no_id, class_no_id) if it is a stand-in.

    A stand-in names a group only if none of its documents has a doc_id.
    """
    save = lambda table, kind: write_parquet(table, new_output_path(docs.sparkSession, kind))
    docs = docs.select(document_key().alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "text")
    signed = save(_signatures(docs), "signatures")
    # One document stands for all copies of a text, one with a doc_id if there is any.
    distinct = save(signed.where("content is not null").groupBy("content")
                    .agg(F.min(F.struct("no_id", "doc_id", "bands")).alias("first")).select("content", "first.*"), "distinct-texts")
    buckets = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = save(buckets.join(shared, "band"), "buckets")
    # The first leader of a bucket is its member that meets the most others: in a group of altered copies, their original.
    central = met.groupBy("doc_id").agg(F.sum("n").alias("meets"))
    leaders = met.join(central, "doc_id").groupBy("band").agg(
        F.max_by("doc_id", F.struct("meets", "doc_id")).alias("leader0"),
        *(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))).alias(f"leader{k}") for k in range(1, LEADERS)))
    members = save(met.join(leaders, "band"), "led-buckets")
    led = (members.select(F.col("doc_id").alias("b"), F.explode(F.array(*(f"leader{k}" for k in range(LEADERS)))).alias("a"))
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())

    @F.pandas_udf("binary")
    def shingle_bytes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text).tobytes())

    # These ids grow with the corpus, so they are merged in and never broadcast.
    texts = save(docs.select("doc_id", "text").join(central.select("doc_id").hint("merge"), "doc_id")
                 .select("doc_id", shingle_bytes("text").alias("own")).dropDuplicates(["doc_id"]), "shingles")
    links = save(_linked(led, texts), "links")
    groups = connected_groups(links)
    rest = _pairs_left(members.where("n > 2").select("band", "doc_id"), groups, distinct, texts).join(led, ["a", "b"], "left_anti")
    more = save(_linked(rest, texts), "links")
    classes = distinct.join(groups, "doc_id", "left").select("content", F.coalesce("group", "doc_id").alias("class_id"))
    if not more.isEmpty():
        # Only groups are joined from here on: a link between members is one between their groups.
        for end in ("a", "b"):
            more = (more.join(groups.withColumnRenamed("doc_id", end), end, "left")
                    .withColumn(end, F.coalesce("group", end)).drop("group"))
        joined = connected_groups(more.where("a <> b")).withColumnRenamed("doc_id", "class_id")
        classes = classes.join(joined, "class_id", "left").select("content", F.coalesce("group", "class_id").alias("class_id"))
    classes = classes.withColumn("class_no_id", F.lit(False))
    if not distinct.where("no_id").isEmpty():
        # A stand-in may be smaller than the doc_ids of its group.
        members = save(classes.select("content", "class_id").join(distinct.select("content", "doc_id", "no_id"), "content"), "classes")
        names = members.groupBy("class_id").agg(F.min(F.struct("no_id", "doc_id")).alias("name"))
        classes = members.join(names, "class_id").select(
            "content", F.col("name.doc_id").alias("class_id"), F.col("name.no_id").alias("class_no_id"))
    return signed.join(classes, "content", "left").select(
        "doc_id", "no_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_no_id", "no_id").alias("class_no_id"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and class_id, the smallest doc_id of its group.

    Groups are the connected parts of the links between texts whose shingle sets have a Jaccard
    similarity of 0.8 or more.  Copies are compared once.  A document without words is alone.
    Rows without a doc_id are compared like all others; class_id is null if no document of the
    group has one.  Repeated rows each get their result; other columns are ignored.
    """
    return _grouped(docs).select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"),
                                 F.when(~F.col("class_no_id"), F.col("class_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; rows that share it count as one.

    A group without any doc_id keeps one document too.  Rows without a doc_id count as one if
    they have the same text.
    """
    first = _grouped(docs).where("doc_id = class_id").select(F.col("doc_id").alias("key")).distinct()
    own = F.struct(*(docs[c] for c in docs.columns)).alias("own")
    return docs.select(document_key().alias("key"), own).join(first, "key", "left_semi").dropDuplicates(["key"]).select("own.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(corpus_table(spark, data_dir))
