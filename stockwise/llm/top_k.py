"""Exact top-k search by inner product with a pivot-distance index.

One more component gives all candidates the same norm; then a higher inner
product means a smaller distance.  Vectors are keyed by their nearest pivot and
their distance to it, in rings.  A query first searches the cell of its own
pivot, which bounds the distance of its k-th neighbour.  Of the other rings it
searches those that the triangle inequality cannot exclude.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table
from stockwise.session import new_output_path, write_parquet

SCALE = 1024
# Vectors in a block, queries in a block, the most pivots, rings around each pivot.
BLOCK, QUERY_BLOCK, MAX_PIVOTS, RINGS = 2048, 512, 256, 32


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector (whole-numbered float64 components, as bytes) of every usable row.

    Components become floor(scale * x).  Rows that are null, empty or hold null or non-finite
    components are left out; shorter vectors are filled up with zeros.
    """
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.pad(np.floor(scale * v), (0, width - len(v))).astype("<f8").tobytes() for v in batch["embedding"]]
            yield pd.DataFrame({"vec_id": batch["vec_id"].array, "vector": rows})

    return usable.mapInPandas(convert, "vec_id long, vector binary")


def _distances(vectors: np.ndarray, pivots: np.ndarray, radius: float, lifted: bool) -> np.ndarray:
    """Distances to the pivots, all pivots and (if ``lifted``) the vectors raised to norm ``radius``."""
    norms = (vectors ** 2).sum(axis=1)
    own = np.full(len(vectors), radius ** 2) if lifted else norms
    products = vectors @ pivots.T
    if lifted:
        heights = np.sqrt(np.maximum(radius ** 2 - (pivots ** 2).sum(axis=1), 0))
        products += np.sqrt(np.maximum(radius ** 2 - norms, 0))[:, None] * heights
    return np.sqrt(np.maximum(own[:, None] + radius ** 2 - 2 * products, 0))


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query within each pair of a query block and a vector block."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, held in zip(batch["queries"], batch["vectors"], strict=True):
                query_ids, ids = (np.array([row["vec_id"] for row in rows]) for rows in (asked, held))
                scores = _matrix([q["vector"] for q in asked]) @ _matrix([v["vector"] for v in held]).T
                scores[query_ids[:, None] == ids] = -np.inf
                for query, own in zip(query_ids, scores, strict=True):
                    least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
                    near = np.flatnonzero((own >= least) & (own > -np.inf))
                    near = near[np.lexsort((ids[near], -own[near]))][:k]
                    yield pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": own[near].astype(np.int64)})

    return pairs.select("queries", "vectors").mapInPandas(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """Per query its k candidates of highest inner product: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and vector as ``quantise`` makes them, and should be a written table;
    ``is_query`` is an SQL condition on vec_id.  A query is no candidate of its own.  Ties go to
    the smaller vec_id; with fewer than k candidates, all are returned.  Sums are exact up to 2**53.
    """
    spark = vectors.sparkSession
    save = lambda table, kind: write_parquet(table, new_output_path(spark, kind))
    count = vectors.count()
    # Pivots are a bounded sample; every vector is indexed.
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(min(MAX_PIVOTS, count // (4 * BLOCK) + 1)).collect()
    pivots = _matrix([row["vector"] for row in chosen]) if chosen else np.zeros((0, 0))

    def norms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"norm": [float((_matrix(list(batch["vector"])) ** 2).sum(axis=1).max(initial=0))]})

    radius = (vectors.mapInPandas(norms, "norm double").agg(F.max("norm")).first()[0] or 0.0) ** 0.5

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                distance = _distances(_matrix(list(batch["vector"])), pivots, radius, lifted=True)
                nearest = distance.argmin(axis=1)
                yield batch.assign(cell=nearest, distance=distance[np.arange(len(batch)), nearest])

    ring = F.floor(F.col("distance") * RINGS / F.lit(2 * radius + 1)).cast("int")
    index = save(vectors.mapInPandas(key, "vec_id long, vector binary, cell int, distance double")
                 .withColumn("ring", ring), "vector-index")
    rings = index.groupBy("cell", "ring").agg(
        F.min("distance").alias("inner"), F.max("distance").alias("outer"), F.count("*").alias("n"))
    summary = rings.toPandas()  # at most MAX_PIVOTS * RINGS rows

    row = F.collect_list(F.struct("vec_id", "vector"))
    # Hot rings are split, so no block is large.
    blocks = save(index.join(rings.select("cell", "ring", "n"), ["cell", "ring"])
                  .groupBy("cell", "ring", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK)).alias("split"))
                  .agg(row.alias("vectors")), "vector-blocks")
    asked = index.where(is_query)
    splits = F.ceil(F.count("*").over(Window.partitionBy("cell")) / QUERY_BLOCK)
    queries = save(asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), splits))
                   .groupBy("cell", "block").agg(row.alias("queries")), "query-blocks")

    near = save(_best(queries.join(blocks, "cell"), k), "near-neighbours")
    bounds = near.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores")).select(
        F.col("query_id").alias("vec_id"), F.get("scores", F.lit(k - 1)).alias("bound"))

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rings of other cells that may hold a better candidate."""
        cells, inner, outer = (summary[c].to_numpy() for c in ("cell", "inner", "outer"))
        for batch in batches:
            if len(batch):
                own = _matrix(list(batch["vector"]))
                distance = _distances(own, pivots, radius, lifted=False)[:, cells]
                least = np.maximum(np.maximum(inner - distance, distance - outer), 0)
                # A null bound: fewer than k candidates so far.
                bound = batch["bound"].astype(float).fillna(-np.inf).to_numpy()
                furthest = np.sqrt(np.maximum((own ** 2).sum(axis=1) + radius ** 2 - 2 * bound, 0))
                open_rings = (least <= furthest[:, None] + 1e-6 * (radius + 1)) & (cells != batch["cell"].to_numpy()[:, None])
                query, at = np.nonzero(open_rings)
                yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[query], "vector": batch["vector"].to_numpy()[query],
                                    "cell": cells[at], "ring": summary["ring"].to_numpy()[at]})

    more = (asked.select("vec_id", "vector", "cell").join(bounds, "vec_id", "left")
            .mapInPandas(reach, "vec_id long, vector binary, cell int, ring int"))
    more = (more.groupBy("cell", "ring", F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // (100 * QUERY_BLOCK)) or 1)).alias("block"))
            .agg(row.alias("queries")))
    found = near.unionByName(_best(more.join(blocks, ["cell", "ring"]), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = write_parquet(quantise(corpus_table(spark, data_dir, "embeddings")), new_output_path(spark, "vectors"))
    return top_k(vectors, "vec_id % 100 = 0")
