"""From raw documents to packed training sequences, stage by stage.

Each stage is written as a Parquet table and read back as the input of the
next, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm.jobs import tokenizer_definition
from catalogkit.llm.packing import pack_documents
from catalogkit.llm.private_data import learn_spans, redact_private_data
from catalogkit.llm.quality import keep_quality
from catalogkit.llm.repeated_passages import remove_repeats
from catalogkit.llm.shingle_join import drop_near_duplicates
from catalogkit.llm.tables import DOCUMENT_COLUMNS, documents, stored
from catalogkit.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking keeps."""
    return keep_quality(docs, read_table(spark, sf_dir, "labels")).select(*DOCUMENT_COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; those with nothing else go."""
    left = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact_private_data(docs, learn_spans(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return pack_documents(docs, tokenizer_definition(), keep_words=False)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("personal data", redacted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under `sf_dir`; returns the packed sequences."""
    table = documents(spark, sf_dir)
    for name, stage in STAGES:
        table = stored(stage(spark, table, sf_dir), name.replace(" ", "-"))
    return table
