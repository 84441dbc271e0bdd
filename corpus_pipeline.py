"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Between stages the documents are
written to the shared work storage, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm import mixing, near_duplicates, packing, personal_data, quality_model
from relata.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a network trained on the labelled ones finds poor."""
    labels = read(spark, data_dir, "labels").where(~quality_model.held_out())
    return quality_model.good_documents(docs, quality_model.fit(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put placeholders in place of personal data."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
