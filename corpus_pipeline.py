"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept.  Between stages the documents are written as Parquet, so a lost
executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import language_id, mixing, near_duplicates, packing, personal_data
from stockwise.llm.common import corpus_table, prepare_session
from stockwise.session import new_output_path, write_parquet


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found, ``und`` if no row is labelled; documents without any text in letters go."""
    prepare_session(spark)
    model = language_id.fit_languages(docs)
    return docs.withColumn("lang", language_id.language_of(F.col("text"), *model)).where("lang is not null")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare_session(spark)
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    prepare_session(spark)
    return docs.withColumn("text", personal_data.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return mixing.take_documents(docs, mixing.mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences; the result holds their token ids."""
    prepare_session(spark)
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = corpus_table(spark, data_dir)
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs = write_parquet(docs, new_output_path(spark, name.replace(" ", "-")))
    return docs
