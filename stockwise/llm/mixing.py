"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is due the same number of copies, mostly a fraction.
Pivotal rounding pairs two fractions and moves words at random from one to the
other until one is whole, which keeps both expectations and the sum.  Blocks of
documents are rounded side by side; the one fraction that each block leaves
goes up a reduction tree.  A source's last fraction becomes a whole copy with its
own probability, so only whole texts are taken and a source ends within one
document of its target.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.common import WORD, corpus_table, document_key
from stockwise.session import new_output_path, write_parquet

# Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
# Size of the mix and of a source's largest share, as multiples of what there is.
MIX_SHARE, MOST_COPIES = 1.5, 2
# Fractions that one block or node of the tree rounds.
BLOCK = 256

UNIT = "struct<doc_id: bigint, size: bigint, part: double>"
DONE = "array<struct<doc_id: bigint, size: bigint, copies: int>>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source: source_no (code-point order, null last), source, documents, source_size, target.

    Sources share the mix by weight, each up to MOST_COPIES times its size; what is over is shared
    again.  The common level (words a unit of weight) follows from the sources in the order in
    which they reach their limit: it is the largest of the levels that leave out those before.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    limit = MOST_COPIES * F.col("source_size")
    full_first = Window.orderBy(limit / F.col("weight"), "source_no")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((MIX_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (by_source.withColumn("source_no", number)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
            .withColumn("level", level)
            .select("source_no", "source", "documents", "source_size",
                    F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target")))


def _uniform(*seeds: Column) -> Column:
    """A number from 0 to 1 (exclusive) that depends on the seeds alone."""
    return F.pmod(F.xxhash64(*seeds), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _pair(state: Column, unit: Column, seed: int) -> Column:
    """Pair the fraction held so far with the next one; one of the two is settled at 0 or 1 copies."""
    held = state["rest"]
    have, lack = held["part"] * held["size"], (1 - held["part"]) * held["size"]
    other_has, other_lacks = unit["part"] * unit["size"], (1 - unit["part"]) * unit["size"]
    up, down = F.least(lack, other_has), F.least(have, other_lacks)
    gains = _uniform(held["doc_id"], unit["doc_id"], F.lit(seed)) * (up + down) < down
    settles_held = F.when(gains, lack <= other_has).otherwise(have <= other_lacks)

    def settled(which: Column, copies: Column) -> Column:
        return F.struct(which["doc_id"].alias("doc_id"), which["size"].alias("size"), copies.cast("int").alias("copies"))

    def left(which: Column, words: Column) -> Column:
        part = F.least(F.greatest(words / which["size"], F.lit(0.0)), F.lit(1.0))
        return F.struct(which["doc_id"].alias("doc_id"), which["size"].alias("size"), part.alias("part"))

    next_state = F.when(settles_held, F.struct(
        left(unit, F.when(gains, other_has - lack).otherwise(other_has + have)).alias("rest"),
        F.concat(state["done"], F.array(settled(held, gains))).alias("done"),
    )).otherwise(F.struct(
        left(held, F.when(gains, have + other_has).otherwise(have - other_lacks)).alias("rest"),
        F.concat(state["done"], F.array(settled(unit, ~gains))).alias("done"),
    ))
    return F.when(held.isNull(), F.struct(unit.alias("rest"), state["done"].alias("done"))).otherwise(next_state)


def _round_blocks(units: DataFrame, seed: int) -> DataFrame:
    """Round the units (source_no, block, unit) of each block: all but one are done, one is the rest."""
    start = F.struct(F.lit(None).cast(UNIT).alias("rest"), F.array().cast(DONE).alias("done"))
    return (units.groupBy("source_no", "block").agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select("source_no", "block", F.aggregate("units", start, lambda s, u: _pair(s, u, seed)).alias("state"))
            .select("source_no", "block", "state.rest", "state.done"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, text): doc_id, size, source_size, target, taken.

    ``size`` is the number of words (0 for a null text) and ``taken`` how many words the mix
    takes, always in whole copies.  Rows without a source form a source of their own.  Repeated
    rows are mixed once each.  For a row without a doc_id, a hash of its text stands in.
    The same input gives the same mix, whatever its partitioning.
    """
    spark = docs.sparkSession
    save = lambda table, kind: write_parquet(table, new_output_path(spark, kind))
    sizes = save(docs.select(document_key().alias("doc_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                             .alias("size")), "mix-sizes")
    sources = save(source_targets(sizes, weights), "mix-sources")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    due = (sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
           .withColumn("whole", F.floor(copies)).withColumn("part", copies - F.floor(copies)))
    in_part = (F.col("part") > 0) & (F.col("size") > 0)
    blocks = F.ceil(F.col("documents") / BLOCK)
    units = due.where(in_part).select(
        "source_no", F.pmod(F.xxhash64("doc_id"), blocks).alias("block"), F.struct("doc_id", "size", "part").alias("unit"))

    done = []
    width = -(-(sources.agg(F.max("documents")).first()[0] or 0) // BLOCK)
    while True:
        level = save(_round_blocks(units, seed + len(done)), "mix-level")
        done.append(level.select("source_no", F.inline("done")))
        if width <= 1:
            break
        width = -(-width // BLOCK)
        units = level.select("source_no", F.floor(F.col("block") / BLOCK).alias("block"), F.col("rest").alias("unit"))
    drawn = _uniform(F.col("rest.doc_id"), F.col("source_no"), F.lit(seed)) < F.col("rest.part")
    extra = level.select("source_no", "rest.doc_id", "rest.size", drawn.cast("int").alias("copies"))
    for table in done:
        extra = extra.unionByName(table)
    mixed = (extra.join(sources, "source_no")
             .select("doc_id", "size", "source_size", "target", ((F.floor(copies) + F.col("copies")) * F.col("size")).alias("taken")))
    settled = due.where(~in_part).select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size")).alias("taken"))
    return mixed.unionByName(settled).withColumn("taken", F.col("taken").cast("long"))


def take_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, with the same columns.

    Rows that share a doc_id, or have none and the same text, count as one document, which is
    taken as often as all of them together.
    """
    copies = F.sum(F.when(F.col("size") > 0, F.expr("taken div size")).otherwise(0)).cast("int")
    amounts = mix.groupBy("doc_id").agg(copies.alias("copies")).where("copies > 0")
    amounts = amounts.select(F.col("doc_id").alias("taken_id"), F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    own = F.struct(*(docs[c] for c in docs.columns)).alias("own")
    return (docs.select(document_key().alias("taken_id"), own).dropDuplicates(["taken_id"]).join(amounts, "taken_id")
            .select("own.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into the mix of all sources."""
    return mix_sources(corpus_table(spark, data_dir))
