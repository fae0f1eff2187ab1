"""Restartable streams over landed files.

Files are read with a declared schema (no inference) by Spark's file stream
source, which records in its checkpoint which files each micro-batch took;
a restart with the same checkpoint skips every file already processed.
Runs use the available-now trigger: process what has landed, then stop, so
a scheduler can start the same job again later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema: str, files_glob: str | None = None,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of ``folder`` (optionally only those whose
    name matches ``files_glob``), oldest first.  ``folder`` may be a pattern."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if files_glob:
        reader = reader.option("pathGlobFilter", files_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> StreamingQuery:
    """Start an append of ``df`` to a file sink, exactly once per input file.

    The file sink keeps a log of committed files next to the data; readers
    of ``path`` see only committed batches, so a batch retried after a
    failure is never counted twice.
    """
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def upsert_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "update") -> StreamingQuery:
    """Start a stream whose micro-batches are handed to ``handler(batch, batch_id)``.

    The handler must be idempotent per ``batch_id``: after a failure Spark
    replays the last batch with the same id.
    """
    return (df.writeStream.outputMode(output_mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising their error if any failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
