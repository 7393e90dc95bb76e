"""Sinks: replace a stored table, or replace only some of its date partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this module with its columns in their written order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), schema: StructType | None = None, placed: bool = False) -> DataFrame:
    """Full-refresh sink: conform ``df`` to its declared schema, replace the
    table at ``path`` and return the stored table.

    Partitioned writes go through a REBALANCE on the partition columns, so each
    date lands in few files while adaptive execution still splits an oversized
    date across tasks. Rows that are ``placed`` already lie by those columns and
    are not moved again. Reading the table back cuts the lineage: later steps
    scan files instead of recomputing the plan.
    """
    if schema is not None:
        df = df.to(schema)
    out = df
    if partition_by and not placed:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def is_marked(spark: SparkSession, path: str) -> bool:
    """Whether a job's step was marked as finished at ``path``."""
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException:
        return False


def mark(spark: SparkSession, path: str) -> None:
    """Record that a job's step is finished."""
    spark.range(1).write.mode("overwrite").parquet(path)


def swap_partitions(staged: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``staged`` has rows for.

    Spark removes the old files of a partition before it moves the new ones in,
    so a stop can leave partitions missing until the swap is run again.
    """
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def replace_partitions(
    spark: SparkSession, build: Callable[[], DataFrame], schema: StructType, path: str, partition_by: Sequence[str], staging: str
) -> None:
    """Replace only the partitions of ``path`` that ``build()`` has rows for.

    The rows may be computed from the same table, so they are first written to
    ``staging`` and marked as complete there. A rerun after a stop swaps the
    marked copy in again and never computes it from a table that lacks a
    partition. Untouched partitions keep their files.
    """
    if not is_marked(spark, f"{staging}/complete"):
        build().hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{staging}/rows")
        mark(spark, f"{staging}/complete")
    swap_partitions(read_back(spark, f"{staging}/rows", schema), path, partition_by)
