"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


MAX_FILES = 1000
"""Files that one micro-batch takes; what is waiting beyond them follows in the next."""


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int = MAX_FILES) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, a file or a glob).

    A single file is addressed through a pattern that only it matches, so the
    source lists it without treating it as a partition root.
    """
    single = path.endswith(".parquet") and not any(ch in path for ch in "*?[")
    source = f"{path[:-1]}[{path[-1]}]" if single else path
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Consume everything available now through ``handler(batch_df, batch_id)``,
    with progress saved in ``checkpoint``; a rerun resumes from there."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")
