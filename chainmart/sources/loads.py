"""Incremental loads into stored tables.

Two policies, both keyed:
  * high-water upsert: batch rows dated on or after their ticker's latest
    stored date replace stored rows with the same key; older batch rows are
    ignored;
  * insert-new-only: batch rows whose key is not stored yet are appended;
    stored rows never change.

The pure functions compute the resulting rows; the ``*_into`` functions
apply them to a stored Parquet table so that a rerun after a stop leaves the
same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chainmart.sources.sinks import is_marked, mark, read_back, replace_partitions


def one_per_key(df: DataFrame, keys: Sequence[str], ts: str = "pull_ts_utc") -> DataFrame:
    """Keep one row per key: the latest ``ts``; the row hash makes the pick
    among equal stamps deterministic, so reruns choose the same row."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc(), F.xxhash64(*[F.col(c) for c in df.columns]).desc())
    return df.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")


def high_water_marks(target: DataFrame, date_col: str, by: str = "ticker") -> DataFrame:
    """Each ticker's latest stored date (one small row per ticker)."""
    return target.groupBy(by).agg(F.max(date_col).alias("_mark"))


def kept_batch(batch: DataFrame, marks: DataFrame, date_col: str, keys: Sequence[str], by: str = "ticker") -> DataFrame:
    """Batch rows on or after their ticker's mark (all rows of an unseen
    ticker), reduced to the latest load per key."""
    kept = (
        batch.join(marks, by, "left")
        .filter(F.col("_mark").isNull() | (F.col(date_col) >= F.col("_mark")))
        .drop("_mark")
    )
    return one_per_key(kept, keys)


def upsert_rows(target: DataFrame, kept: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in ``kept`` (repeats included) plus ``kept``."""
    survivors = target.join(kept.select(*keys).distinct(), list(keys), "left_anti")
    return survivors.unionByName(kept)


def incremental_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """The table after a high-water upsert of ``batch`` into ``target``."""
    kept = kept_batch(batch, high_water_marks(target, date_col), date_col, keys)
    return upsert_rows(target, kept, keys)


def insert_new_only(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows (one per key) whose key does not occur in ``target``."""
    fresh = batch.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return one_per_key(fresh, keys)


def _read_if_stored(spark: SparkSession, path: str | None) -> DataFrame | None:
    try:
        return spark.read.parquet(path) if path else None
    except AnalysisException:
        return None


def upsert_into(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    date_col: str,
    state_path: str,
    partition_col: str | None = None,
    marks_path: str | None = None,
) -> DataFrame:
    """Apply a high-water upsert to the stored table at ``table_path``.

    The table is partitioned by ``partition_col`` (the date itself by default, or
    a coarser column such as a month for small tables). Only the touched
    partitions are read and rewritten.

    ``state_path`` belongs to this one load. Each step leaves its result there
    before the next begins: the marks, the kept rows, the new partitions. A rerun
    after a stop at any point goes on from them and ends with the same table, and
    a rerun of a finished load changes nothing, even if newer loads followed.

    With ``marks_path`` the per-ticker marks are kept in a small table beside the
    store: read from there instead of scanning the whole stored table, and
    advanced by the load's own dates afterwards.
    """
    part = partition_col or date_col
    target = spark.read.parquet(table_path)
    schema = target.schema
    if is_marked(spark, f"{state_path}/finished"):
        return read_back(spark, table_path, schema)
    if not is_marked(spark, f"{state_path}/kept_complete"):
        start = _read_if_stored(spark, marks_path)
        (high_water_marks(target, date_col) if start is None else start).write.mode("overwrite").parquet(f"{state_path}/marks")
        marks = spark.read.parquet(f"{state_path}/marks")
        kept_batch(batch.select(*schema.fieldNames()), marks, date_col, keys).write.mode("overwrite").parquet(f"{state_path}/kept")
        mark(spark, f"{state_path}/kept_complete")
    kept = read_back(spark, f"{state_path}/kept", schema)

    def new_partitions() -> DataFrame:
        return upsert_rows(target.filter(F.col(part).isin(touched_values(kept, part))), kept, keys)

    replace_partitions(spark, new_partitions, schema, table_path, [part], f"{state_path}/staging")
    if marks_path is not None:
        marks = spark.read.parquet(f"{state_path}/marks")
        advanced = marks.unionByName(high_water_marks(kept, date_col)).groupBy("ticker").agg(F.max("_mark").alias("_mark"))
        advanced.write.mode("overwrite").parquet(marks_path)
    mark(spark, f"{state_path}/finished")
    return read_back(spark, table_path, schema)


def touched_values(kept: DataFrame, part: str) -> list:
    """The distinct partition values a load touches. A load spans a few
    dates, so the list is small; filtering the stored table on it prunes the
    scan to those partitions instead of reading the whole history."""
    return [r[0] for r in kept.select(part).distinct().collect()]


def insert_new_into(spark: SparkSession, table_path: str, batch: DataFrame, keys: Sequence[str], date_col: str = "trade_date") -> DataFrame:
    """Append the batch's new keys to the stored table at ``table_path``.

    Only stored rows of the batch's dates are compared. Rerunning with the same
    batch appends nothing: the keys are then stored.
    """
    target = spark.read.parquet(table_path)
    rows = batch.select(*target.columns)
    near = target.filter(F.col(date_col).isin(touched_values(rows, date_col)))
    insert_new_only(near, rows, keys).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)
