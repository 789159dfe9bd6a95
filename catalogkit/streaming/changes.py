"""Apply the catalog change feed continuously to a change table.

The feed is read with Structured Streaming's file source, in arrival order
(file order), and each micro-batch is merged with `merge_into_change_table`.
The streaming checkpoint records which files were consumed; a merge run twice
changes nothing, so a batch replayed after a stop, or a change delivered twice,
does no harm.  The table is compacted every so many batches, which keeps reads
of a long-running merge fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catalogkit.schema import CATALOG_CHANGES_SCHEMA
from catalogkit.streaming.change_table import compact_change_table, merge_into_change_table


def start_change_merge(
    spark: SparkSession,
    changes_source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 100,
) -> StreamingQuery:
    """Start merging the change files under `changes_source` into the table at `table_path`."""
    reader = spark.readStream.schema(CATALOG_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(changes_source)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_change_table(batch.sparkSession, table_path, batch)
        if (batch_id + 1) % compact_every == 0:
            compact_change_table(batch.sparkSession, table_path)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
