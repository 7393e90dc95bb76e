"""Continuous unusual-flow and position-build alerts from streamed chain rows.

Raw rows are landed per micro-batch and hash-bucketed by option symbol, so every
copy of a chain key sits in one bucket. Each micro-batch recomputes facts and flow
pressure for the contracts it brought, over all their rows landed so far, and
writes their alert rows under its batch id together with the list of contracts it
rebuilt. The alert table is, per contract, the rows of the latest rebuild; a
superseded or late row is therefore replaced, never left behind, and a replayed
micro-batch rewrites its own folders identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chainmart.operators.contracts import contract_facts
from chainmart.operators.signals import FLOW_COLUMNS, flow_pressure
from chainmart.sources.loads import touched_values
from chainmart.sources.schemas import CHAIN_QUOTES
from chainmart.streaming.common import MAX_FILES, file_stream, run_to_end

ALERT_LABELS = ("UNUSUAL_FLOW", "POSITION_BUILD")


def symbol_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("option_symbol")), F.lit(buckets)).cast("int")


def _current_alerts(spark: SparkSession, out: str) -> DataFrame:
    alerts = spark.read.parquet(f"{out}/alerts")
    latest = spark.read.parquet(f"{out}/rebuilt").groupBy("option_symbol").agg(F.max("batch_id").alias("batch_id"))
    return alerts.join(latest, ["option_symbol", "batch_id"], "left_semi").select(*FLOW_COLUMNS)


def run_unusual_flow_stream(
    spark: SparkSession, chain_path: str, positions: DataFrame, out: str, buckets: int = 64, max_files: int = MAX_FILES
) -> DataFrame:
    """Stream raw chain rows at ``chain_path``; returns the alert rows once
    everything available is consumed."""
    cols = CHAIN_QUOTES.fieldNames()
    # A declared schema also reads the folder of a batch without rows.
    stored = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CHAIN_QUOTES) + ", bucket int"

    def handle(batch: DataFrame, batch_id: int) -> None:
        own_path = f"{out}/landed/batch_id={batch_id}"
        rows = batch.select(*cols).withColumn("bucket", symbol_bucket(buckets))
        rows.write.mode("overwrite").partitionBy("bucket").parquet(own_path)
        own = spark.read.schema(stored).parquet(own_path)
        brought = own.select("option_symbol").distinct()
        landed = spark.read.schema(f"{stored}, batch_id bigint").parquet(f"{out}/landed").filter((F.col("batch_id") <= batch_id) & F.col("bucket").isin(touched_values(own, "bucket")))
        history = landed.join(brought, "option_symbol", "left_semi").select(*cols)
        flagged = flow_pressure(contract_facts(history, positions)).filter(F.col("flow_pressure_label").isin(*ALERT_LABELS))
        flagged.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
        brought.write.mode("overwrite").parquet(f"{out}/rebuilt/batch_id={batch_id}")

    run_to_end(file_stream(spark, chain_path, CHAIN_QUOTES, max_files), handle, f"{out}/checkpoint")
    try:
        return _current_alerts(spark, out)
    except AnalysisException:
        return flow_pressure(contract_facts(spark.createDataFrame([], CHAIN_QUOTES), positions)).limit(0)
