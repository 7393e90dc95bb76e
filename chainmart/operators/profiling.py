"""Profiling reports over raw chain rows and contract facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.operators.contracts import occ_decode


def series_mix(facts: DataFrame) -> DataFrame:
    """Fact rows per (ticker, series_type), largest first within a ticker."""
    return (
        facts.groupBy("ticker", "series_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("ticker", F.col("row_count").desc(), "series_type")
    )


def oi_totals(facts: DataFrame) -> DataFrame:
    """Call and put open interest per ticker over all fact dates."""
    def side(name):
        return F.coalesce(F.sum(F.when(F.col("option_type") == name, F.col("open_interest"))), F.lit(0)).cast("bigint")

    return facts.groupBy("ticker").agg(side("call").alias("call_oi"), side("put").alias("put_oi"))


def symbol_parse_profile(chain: DataFrame) -> DataFrame:
    """Rows and undecodable-expiry rows per ticker and symbol length, plus a
    per-ticker total row (symbol_length NULL), from one rollup aggregate."""
    d = occ_decode(chain).withColumn("symbol_length", F.length("option_symbol"))
    return (
        d.rollup("ticker", "symbol_length")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("expiry").isNull()).alias("null_expiry_count"),
            F.grouping_id().alias("_level"),
        )
        .filter(F.col("_level") < 3)
        .select("ticker", F.col("symbol_length").cast("int"), "row_count", "null_expiry_count")
    )


def unparsed_symbols(chain: DataFrame, k: int = 20) -> DataFrame:
    """Per ticker, the k undecodable-expiry rows with most open interest
    (NULLs last; ties by symbol, date, then load time). The rank filter lets Spark keep
    only a per-partition top-k before the shuffle."""
    d = occ_decode(chain).filter(F.col("expiry").isNull()).withColumn("symbol_length", F.length("option_symbol"))
    w = Window.partitionBy("ticker").orderBy(
        F.col("open_interest").desc_nulls_last(), F.col("option_symbol"), F.col("pull_date"), F.col("pull_ts_utc")
    )
    return (
        d.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("ticker", "rank", "pull_date", "option_symbol", "symbol_length", "open_interest", "bid", "ask", "gamma")
    )


def contract_count_approx(chain: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct option symbols per ticker and month
    (HyperLogLog++, mergeable map-side), with the exact row count."""
    return chain.groupBy("ticker", F.trunc("pull_date", "month").alias("month")).agg(
        F.approx_count_distinct("option_symbol", rsd).alias("distinct_contracts"),
        F.count(F.lit(1)).alias("rows"),
    )
