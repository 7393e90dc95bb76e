"""Continuous insert-new-only loading of fetched bars.

Stored bars are a seeded base table plus one appended folder per
micro-batch. A micro-batch inserts one row for each (trade_date, ticker) not
present in the base or in any earlier micro-batch, so a key first seen in
one micro-batch is never inserted again; a replayed micro-batch overwrites
its own folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chainmart.sources.bars import bars_normalize
from chainmart.sources.loads import insert_new_only, touched_values
from chainmart.sources.schemas import BAR_FEED, BAR_HISTORY
from chainmart.streaming.common import MAX_FILES, file_stream, run_to_end

BAR_KEY = ["trade_date", "ticker"]


def _stored(spark: SparkSession, base_path: str, appended_path: str, before_batch: int | None = None) -> DataFrame:
    cols = BAR_HISTORY.fieldNames()
    base = spark.read.schema(BAR_HISTORY).parquet(base_path).select(*cols)
    try:
        appended = spark.read.parquet(appended_path)
    except AnalysisException:
        return base
    if before_batch is not None:
        appended = appended.filter(F.col("batch_id") < before_batch)
    return base.unionByName(appended.select(*cols))


def run_bars_ingest_stream(
    spark: SparkSession, feed_path: str, bar_history: DataFrame, out: str, load_time, max_files: int = MAX_FILES
) -> DataFrame:
    """Stream the bar fetch at ``feed_path`` into stored bars seeded from
    ``bar_history``; returns the stored table after consuming everything
    available. Rerunning with the same ``out`` resumes from saved progress."""
    base_path = f"{out}/base"
    appended_path = f"{out}/appended"
    try:
        spark.read.parquet(base_path)
    except AnalysisException:
        bar_history.select(*BAR_HISTORY.fieldNames()).write.mode("overwrite").parquet(base_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bars = bars_normalize(batch, load_time)
        existing = _stored(spark, base_path, appended_path, before_batch=batch_id)
        near = existing.filter(F.col("trade_date").isin(touched_values(bars, "trade_date")))
        fresh = insert_new_only(near, bars, BAR_KEY)
        fresh.write.mode("overwrite").parquet(f"{appended_path}/batch_id={batch_id}")

    run_to_end(file_stream(spark, feed_path, BAR_FEED, max_files), handle, f"{out}/checkpoint")
    return _stored(spark, base_path, appended_path)
