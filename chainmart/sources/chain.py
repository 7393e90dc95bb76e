"""Landed option-chain documents -> flat raw chain rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.sources.schemas import CHAIN_QUOTES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def count_to_int(value: Column) -> Column:
    """A count landed as double -> int: rounded half away from zero; NULL,
    NaN or out-of-range values become NULL."""
    r = F.round(value, 0)
    return F.when(~F.isnan(value) & r.between(INT_MIN, INT_MAX), r.cast("int"))


def chain_flatten(docs: DataFrame) -> DataFrame:
    """One raw chain row per element of ``data.options``.

    Elements with a NULL option are skipped and a NULL or empty array yields
    no rows; repeated documents yield repeated rows. The document supplies
    pull date, ticker, provider, load time, the provider timestamp (as
    feed_timestamp) and the underlying close. Counts become ints.
    """
    e = docs.select(
        "pull_date", "ticker", "provider", "pull_ts_utc",
        F.col("timestamp").alias("feed_timestamp"),
        F.col("data.close").alias("underlying_close"),
        F.explode("data.options").alias("o"),
    ).filter(F.col("o.option").isNotNull())
    renamed = {"option_symbol": "option", "opt_open": "open", "opt_high": "high", "opt_low": "low"}
    counts = {"bid_size", "ask_size", "open_interest", "volume"}
    doc_level = {"pull_date", "ticker", "provider", "pull_ts_utc", "feed_timestamp", "underlying_close"}
    cols = []
    for field in CHAIN_QUOTES.fields:
        name = field.name
        if name in doc_level:
            cols.append(F.col(name))
        elif name in counts:
            cols.append(count_to_int(F.col(f"o.{name}")).alias(name))
        else:
            cols.append(F.col(f"o.{renamed.get(name, name)}").alias(name))
    return e.select(*cols)
