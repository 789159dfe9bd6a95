"""Ingest dump files and JSON Lines exports as they arrive.

Both jobs are stateless row transforms on Structured Streaming's file source,
written with the Parquet file sink.  The source's checkpoint records which
files each micro-batch consumed and the sink's metadata log records which
output files each batch committed, so after a stop and restart every input
file is loaded exactly once; readers of the output folder see only committed
batches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from catalogkit.schema import CANONICAL_COLUMNS, CATALOG_JSONL_SCHEMA, DUMP_TEXT_SCHEMA
from catalogkit.sources.dump import ingest_dump_with_source
from catalogkit.sources.jsonl import jsonl_quarantine, load_catalog_jsonl


def _sink(df, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_dump_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the products of each newly arriving dump_text file to the table at `table`."""
    reader = spark.readStream.schema(DUMP_TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = ingest_dump_with_source(reader.parquet(source)).select(*CANONICAL_COLUMNS, "file_id")
    return _sink(rows, table, checkpoint, available_now)


def start_jsonl_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Load newly arriving catalog_jsonl lines: typed rows to `table`, rejects to `quarantine`.

    Two queries read the same source, each with its own checkpoint folder
    under `checkpoint`.
    """

    def lines():
        reader = spark.readStream.schema(CATALOG_JSONL_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    base = checkpoint.rstrip("/")
    typed = _sink(load_catalog_jsonl(lines()), table, base + "/rows", available_now)
    rejected = _sink(jsonl_quarantine(lines()), quarantine, base + "/quarantine", available_now)
    return typed, rejected
