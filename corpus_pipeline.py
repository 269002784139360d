"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as ``(spark, docs,
data_dir)``, and returns them with the columns of ``documents``; the last returns
token sequences. Between stages the documents are written as Parquet, so a
stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import jaccard_join, line_labels, mixing, packing, pseudonyms
from hirelens.llm.queries import pseudonym_key, table, vocabulary
from hirelens.llm.storage import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and consist of content lines."""
    return line_labels.keep_good(docs, line_labels.train_on_labels(docs, table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return jaccard_join.without_similar(docs, n=5, percent=80)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and addresses."""
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for; some appear up to three times, some not at all."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as sequences to train on; a document that the mix takes several times is in several places."""
    return packing.training_sequences(docs, vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
