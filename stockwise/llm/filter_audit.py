"""How filters of documents interact: what each removes, in every order of applying them.

A filter's removals depend on the filters before it.  Documents are first
counted by the set of filters that they fail, so the orders are enumerated over
those few cells and never over documents.  A recursive query extends each
order by the filters it lacks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table
from stockwise.session import new_output_path, write_parquet

SPACE = r"[\x20\x09-\x0D]+"
# The filter that repeated texts fail; it takes all documents to judge, the others take one.
REPEATED = "E"

# The anchor holds the cells' masks before any filter.  Each level applies one more filter and
# says what becomes of each mask there: kept, removed, or failing a filter that came too late.
ORDERS = """
WITH RECURSIVE steps (filter_order, filter, step, applied, mask, kept, removed, redundant, unique_fails) AS (
    SELECT '', '', 0, 0, mask, 1, 0, 0, 0 FROM (SELECT DISTINCT mask FROM {cells})
    UNION ALL
    SELECT concat(filter_order, f.letter), f.letter, step + 1, applied | f.bit, mask,
           int(mask & (applied | f.bit) = 0),
           int(mask & applied = 0 AND mask & f.bit != 0),
           int(mask & applied != 0 AND mask & f.bit != 0),
           int(mask = f.bit)
    FROM steps JOIN {filters} f ON applied & f.bit = 0
),
metrics AS (
    SELECT part, filter_order AS prefix, filter, step,
           sum(kept * documents) AS kept, sum(removed * documents) AS removed,
           sum(redundant * documents) AS redundant, sum(unique_fails * documents) AS unique_fails,
           sum(removed * good) AS good_lost, sum(removed * toxic) AS toxic_lost
    FROM steps JOIN {cells} USING (mask)
    WHERE step > 0
    GROUP BY part, filter_order, filter, step
),
orders AS (
    SELECT prefix AS filter_order, explode(sequence(1, step)) AS step
    FROM (SELECT DISTINCT prefix, step FROM metrics WHERE step = {n_filters})
)
SELECT part, filter_order, m.step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, filter) AS shapley
FROM orders o JOIN metrics m ON m.step = o.step AND m.prefix = left(filter_order, o.step)
"""


def text_failures(texts: DataFrame) -> DataFrame:
    """Add ``bits``: how a row's ``text`` fails, bit by bit: too short, repetitive, upper case, symbols."""
    n_words, length = F.size("words").cast("long"), F.length("text").cast("long")
    failures = (n_words < 100, 100 * F.size(F.array_distinct("words")) < 80 * n_words,
                100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * length, F.col("text").rlike("[#$%&*|]"))
    bits = reduce(Column.bitwiseOR, (F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)))
    return texts.withColumn("words", F.array_remove(F.split("text", SPACE), "")).withColumn("bits", bits).drop("words")


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents counted by part and by the filters they fail (a bit each, by letter): part, mask, documents, good, toxic.

    A null text is empty, a null part is the empty string, and rows of ``labels`` without a document
    are ignored.  A text is repeated if a smaller doc_id has the same; a row without a doc_id never
    is.  Copies are counted before they are compared, so a text that many documents share stays small.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = text_failures(texts).select(
        "doc_id", "part", "bits", F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256))).alias("content"))
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("documents", "good", "toxic")]
    by_id = (rows.join(marks, "doc_id", "left").withColumn("documents", F.lit(1))
             .groupBy("content", "part", "bits", "doc_id").agg(*sums))
    # Per text and part: all its rows, and those of its smallest doc_id there.
    by_text = by_id.groupBy("content", "part", "bits").agg(
        *sums, F.min(F.struct("doc_id", "documents", "good", "toxic")).alias("first"))
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("content"))
    counts = ("documents", "good", "toxic")
    # How many of a text's rows are not repeats: those of its smallest doc_id, and all without one.
    original = {c: F.when(F.col("content").isNull(), F.col(c)).when(F.col("is_first"), F.col(f"first.{c}")).otherwise(0) for c in counts}
    repeated = F.col("bits").bitwiseOR(F.lit(1 << 4))
    split = F.array(F.struct(F.col("bits").alias("mask"), *(original[c].alias(c) for c in counts)),
                    F.struct(repeated.alias("mask"), *((F.col(c) - original[c]).alias(c) for c in counts)))
    return (by_text.withColumn("is_first", is_first).select("part", F.inline(split)).where("documents > 0")
            .groupBy("part", "mask").agg(*sums))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What every filter does at every step of every order of ``letters``, per part.

    ``cells`` (part, mask, documents, good, toxic) counts documents by the filters they fail, bit i for
    letter i.  Counts per part, order and step: kept (after the step), removed (by it), redundant
    (failing it, but removed before), unique_fails (failing it alone), good_lost, toxic_lost and
    shapley (what the filter removes, over all orders).  An empty table has no rows.  The number of
    orders is the factorial of the number of filters; the recursion's size depends on nothing else.
    """
    spark = cells.sparkSession
    filters = spark.range(len(letters)).select(F.substring(F.lit(letters), F.col("id").cast("int") + 1, F.lit(1)).alias("letter"),
                                               F.expr("shiftleft(1, int(id))").alias("bit"))
    written = write_parquet(cells, new_output_path(spark, "filter-cells"))
    return spark.sql(ORDERS, cells=written, filters=filters, n_filters=len(letters))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters interact on all documents, per language."""
    docs, labels = corpus_table(spark, data_dir), corpus_table(spark, data_dir, "labels")
    return audit_orders(failure_cells(docs, labels), "ABCD" + REPEATED)
