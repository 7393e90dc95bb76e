"""Continuous landing of option-chain documents into the stored raw chain.

The high-water marks are fixed from the stored chain before the first
document arrives. Every micro-batch keeps its decoded rows on or after their mark
in a landed table, partitioned by date, and then replaces only the dates it
touched: of each key that it brought, the latest landed row wins; every other row
of those dates stays. Arrival order and micro-batch split do not change the final
table, and a replayed micro-batch writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from chainmart.operators.contracts import occ_decode
from chainmart.sources.chain import chain_flatten
from chainmart.sources.loads import high_water_marks, one_per_key, touched_values
from chainmart.sources.schemas import CHAIN_DOCS, CHAIN_QUOTES
from chainmart.sources.sinks import is_marked, mark, publish_table, read_back, replace_partitions
from chainmart.streaming.common import MAX_FILES, file_stream, run_to_end

CHAIN_KEY = ["pull_date", "option_symbol"]
RAW_COLUMNS = CHAIN_QUOTES.fieldNames() + ["expiry", "option_type", "strike"]


def _once(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table at ``path``, writing it with ``build()`` first if absent."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        build().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def run_chain_ingest_stream(spark: SparkSession, docs_path: str, stored_chain: DataFrame, out: str, max_files: int = MAX_FILES) -> DataFrame:
    """Stream landed documents at ``docs_path`` into a raw chain table seeded
    from ``stored_chain``; returns the stored raw table once the stream has
    consumed everything available. Rerunning with the same ``out`` resumes."""
    marks = _once(spark, f"{out}/marks", lambda: high_water_marks(stored_chain, "pull_date"))
    raw_path, landed_path = f"{out}/raw_chain", f"{out}/landed"
    schema = occ_decode(stored_chain).schema
    if not is_marked(spark, f"{out}/seeded"):
        publish_table(occ_decode(stored_chain), raw_path, partition_by=["pull_date"])
        mark(spark, f"{out}/seeded")

    def handle(batch: DataFrame, batch_id: int) -> None:
        def new_dates() -> DataFrame:
            rows = occ_decode(chain_flatten(batch)).join(marks, "ticker", "left")
            kept = rows.filter(F.col("_mark").isNull() | (F.col("pull_date") >= F.col("_mark"))).select(*schema.fieldNames())
            own_path = f"{landed_path}/batch_id={batch_id}"
            kept.write.mode("overwrite").partitionBy("pull_date").parquet(own_path)
            own = read_back(spark, own_path, schema)
            brought, dates = own.select(*CHAIN_KEY).distinct(), F.col("pull_date").isin(touched_values(own, "pull_date"))
            landed = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(landed_path)
            earlier = landed.filter(dates & (F.col("batch_id") <= batch_id)).select(*schema.fieldNames())
            winners = one_per_key(earlier.join(brought, CHAIN_KEY, "left_semi"), CHAIN_KEY)
            return read_back(spark, raw_path, schema).filter(dates).join(brought, CHAIN_KEY, "left_anti").unionByName(winners)

        replace_partitions(spark, new_dates, schema, raw_path, ["pull_date"], f"{out}/staging/batch_id={batch_id}")

    run_to_end(file_stream(spark, docs_path, CHAIN_DOCS, max_files), handle, f"{out}/checkpoint")
    return read_back(spark, raw_path, schema).select(*RAW_COLUMNS)
