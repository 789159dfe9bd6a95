"""Jobs over the corpus tables: each reads its tables, runs one operator and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.llm import (
    byte_pairs,
    fingerprints,
    languages,
    licences,
    packing,
    private_data,
    quality,
    repeated_passages,
    shingle_join,
    toxicity,
    vector_links,
)
from catalogkit.llm.tables import documents, words
from catalogkit.sources.tables import read_table


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def licences_job(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names."""
    return licences.recognise_licences(documents(spark, root))


def private_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in each document."""
    return private_data.find_private_data(documents(spark, root), private_data.learn_spans(spark))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document."""
    return toxicity.score_toxicity(documents(spark, root), read_table(spark, root, "labels"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document."""
    return quality.score_quality(documents(spark, root), read_table(spark, root, "labels"))


def byte_pairs_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document encoded to byte-pair tokens and decoded again, as counts and digests."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_pairs.read_ranks(file)
    return byte_pairs.encode_and_decode(documents(spark, root), ranks)


def packing_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in packed training sequences."""
    return packing.pack_documents(documents(spark, root), tokenizer_definition(tokenizers))


def vector_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_links.link_vectors(read_table(spark, root, "embeddings"))


def fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document, held against an edited version and the next document."""
    return fingerprints.compare_with_edited(documents(spark, root))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return shingle_join.group_near_duplicates(documents(spark, root))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is left."""
    left = repeated_passages.remove_repeats(documents(spark, root))
    kept = F.array_join(words(F.col("text")), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from documents of other folds."""
    docs = documents(spark, root)
    return languages.identify_languages(docs, languages.learn_languages(docs))
