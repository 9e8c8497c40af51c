"""Streaming reads of sale rows landing as Parquet files, one or more load batches per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.schema import SALE_SCHEMA


def sale_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream new files under ``landing`` (a folder or glob) oldest first.

    Files are picked up in modification order, so load batches arrive in the
    order they landed; ``max_files_per_trigger`` bounds each micro-batch.
    """
    return (spark.readStream.schema(SALE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing))


def run_to_end(writer, checkpoint: str) -> None:
    """Start a streaming write, process everything available, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
