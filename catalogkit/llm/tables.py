"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.sources.tables import fresh_folder, read_table

#: The columns of a documents table.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITE_SPACE = r"[\x09-\x0D\x20]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space, in order."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def fold_remainder(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document: crc32 of its id as text, modulo `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once as a Parquet table in the shared work folder, and read back.

    Later steps that read it more than once then do not repeat the work, and a
    lost executor costs only a re-read.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int
) -> DataFrame:
    """(doc_id, text, label) of at most `per_class` distinct texts of each class.

    Labels that are null or contradict each other for one document are left
    out.  The documents are chosen by a hash of their id, so the choice is the
    same however the tables are partitioned.
    """
    agreed = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where("label = _most")
        .select("doc_id", "label")
    )
    chosen = None
    for value in (0, 1):
        part = (
            agreed.where(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["text", "label"])
    )


def worker_memory(name: str) -> dict:
    """A dictionary that lives as long as this Python process.

    Python workers run many tasks one after another; what one has worked out
    and kept here, the next one finds.
    """
    return vars(sys.modules.setdefault(f"catalogkit_memory_{name}", ModuleType(name))).setdefault("kept", {})
