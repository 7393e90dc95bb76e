"""Provider bar fetches -> the stored bar layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.functions import wall_clock

DEFAULT_PROVIDER = "feed_b"


def bars_normalize(feed: DataFrame, pull_ts_utc, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Rename the provider's columns, truncate its midnight-exchange-time
    stamp to the UTC wall-clock date, and stamp provider and load time.

    ``pull_ts_utc`` is the load time (a datetime or ISO string), the same on
    every row. Repeated rows are kept.
    """
    return feed.select(
        F.to_date(F.col("Date")).alias("trade_date"),
        "ticker",
        F.lit(provider).alias("provider"),
        "source_symbol",
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Volume").alias("volume"),
        wall_clock(pull_ts_utc).alias("pull_ts_utc"),
    )
