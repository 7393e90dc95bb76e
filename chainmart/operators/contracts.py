"""Raw option chain -> decoded rows -> clean daily contract facts.

The raw chain has one row per contract per pull and may hold re-landed copies
and same-day re-pulls of a key. Facts keep the latest load of each
(pull_date, option_symbol), decode the symbol, drop rows that cannot feed the
exposure math and derive mid price, days to expiry, dollar gamma and a series
label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import decode_option_symbol, gex_contribution

CHAIN_KEY = ("pull_date", "option_symbol")

FACT_COLUMNS = (
    "pull_date", "ticker", "expiry", "strike", "option_type", "option_symbol", "bid", "ask",
    "mid_price", "last_trade_price", "volume", "open_interest", "implied_vol", "delta", "gamma",
    "theta", "vega", "rho", "theo", "dte", "spot", "gex_contribution", "series_type", "pull_ts_utc",
)

# Contracts must expire more than this many days after the pull to be facts.
MIN_DAYS_TO_EXPIRY = 7
# Longer-dated than this (in days) is a LEAP unless it is a held warrant's expiry.
LEAP_DAYS = 365


def occ_decode(chain: DataFrame) -> DataFrame:
    """Add expiry, option_type and strike decoded from each row's option symbol."""
    expiry, option_type, strike = decode_option_symbol(F.col("option_symbol"), F.col("ticker"))
    return chain.withColumns({"expiry": expiry, "option_type": option_type, "strike": strike})


def option_symbol_decode(chain: DataFrame) -> DataFrame:
    """One row per raw row (repeats kept) with the decoded symbol parts."""
    return occ_decode(chain).select("pull_date", "ticker", "option_symbol", "expiry", "option_type", "strike")


# Among rows of one key loaded at the same time, prefer a row with a spot and
# open interest, then the larger value of each column in this order (NULLs
# last), so the pick never depends on how rows arrive. Only columns that facts
# use take part, so the scan still prunes the others.
TIE_PREFERENCE = (
    "underlying_close", "open_interest", "volume", "ticker", "bid", "ask", "iv", "delta", "gamma",
    "theta", "vega", "rho", "theo", "last_trade_price",
)


def _load_order(df: DataFrame) -> list[Column]:
    # Latest load first, then the stated preference, so facts and rejects
    # always agree on the survivor; rows equal on all of it are copies.
    return [F.col("pull_ts_utc").desc()] + [F.col(c).desc_nulls_last() for c in TIE_PREFERENCE if c in df.columns]


def with_load_rank(chain: DataFrame, key=CHAIN_KEY) -> DataFrame:
    """Add ``_load_rank``: 1 for the row of each key that survives dedup."""
    w = Window.partitionBy(*key).orderBy(*_load_order(chain))
    return chain.withColumn("_load_rank", F.row_number().over(w))


def latest_load(chain: DataFrame, key=CHAIN_KEY) -> DataFrame:
    """Keep one row per key: the one loaded last (copies are identical)."""
    return with_load_rank(chain, key).filter(F.col("_load_rank") == 1).drop("_load_rank")


def warrant_expiries(positions: DataFrame) -> DataFrame:
    """Distinct (ticker, expiry) pairs held as warrants, flagged for a left join."""
    return (
        positions.select("ticker", F.col("warrant_expiry").alias("expiry"))
        .dropDuplicates()
        .withColumn("_is_warrant", F.lit(True))
    )


def _fact_filter(dte: Column) -> Column:
    return (
        F.col("expiry").isNotNull()
        & F.col("strike").isNotNull()
        & F.col("underlying_close").isNotNull()
        & (F.col("open_interest") > 0)
        & (dte > MIN_DAYS_TO_EXPIRY)
    )


def contract_facts(chain: DataFrame, positions: DataFrame, key=CHAIN_KEY) -> DataFrame:
    """Clean daily contract facts, one row per (pull_date, option_symbol).

    Keeps the latest load per key, decodes the symbol and keeps rows with an
    expiry, a strike, a spot, positive open interest and more than seven days
    to expiry. mid_price is the bid/ask mean when both are positive, else the
    last trade; NULL volume becomes 0. series_type is WARRANT for a held
    warrant's (ticker, expiry), else LEAP beyond 365 days, else MONTHLY.
    ``key`` may name further columns that follow from the two.
    """
    decoded = occ_decode(latest_load(chain, key))
    dte = F.datediff(F.col("expiry"), F.col("pull_date"))
    kept = decoded.filter(_fact_filter(dte)).withColumn("dte", dte)
    spot = F.col("underlying_close")
    facts = kept.select(
        "pull_date", "ticker", "expiry", "strike", "option_type", "option_symbol", "bid", "ask",
        F.when((F.col("bid") > 0) & (F.col("ask") > 0), (F.col("bid") + F.col("ask")) / F.lit(2.0))
        .otherwise(F.col("last_trade_price"))
        .alias("mid_price"),
        "last_trade_price",
        F.coalesce(F.col("volume"), F.lit(0)).alias("volume"),
        "open_interest",
        F.col("iv").alias("implied_vol"),
        "delta", "gamma", "theta", "vega", "rho", "theo", "dte",
        spot.alias("spot"),
        gex_contribution(F.col("gamma"), F.col("open_interest"), spot, F.col("option_type")).alias("gex_contribution"),
        "pull_ts_utc",
    )
    return series_classify(facts, positions).select(*FACT_COLUMNS)


def series_classify(facts: DataFrame, positions: DataFrame, leap_days: int = LEAP_DAYS) -> DataFrame:
    """Add series_type: WARRANT where a position holds the (ticker, expiry),
    else LEAP beyond ``leap_days`` to expiry, else MONTHLY. The held pairs
    are a small distinct table joined on both keys."""
    return (
        facts.join(warrant_expiries(positions), ["ticker", "expiry"], "left")
        .withColumn(
            "series_type",
            F.when(F.col("_is_warrant"), F.lit("WARRANT"))
            .when(F.col("dte") > leap_days, F.lit("LEAP"))
            .otherwise(F.lit("MONTHLY")),
        )
        .drop("_is_warrant")
    )


def fact_rejects(chain: DataFrame) -> DataFrame:
    """Raw rows that do not become facts, each with the first failed rule.

    Reasons in order: superseded (a later load, or an identical copy, of the
    same key survives instead), undecodable (no expiry or strike), no_spot,
    no_open_interest (NULL or not positive), near_expiry (seven days or less).
    Facts plus rejects account for every raw row.
    """
    ranked = occ_decode(with_load_rank(chain))
    dte = F.datediff(F.col("expiry"), F.col("pull_date"))
    reason = (
        F.when(F.col("_load_rank") > 1, F.lit("superseded"))
        .when(F.col("expiry").isNull() | F.col("strike").isNull(), F.lit("undecodable"))
        .when(F.col("underlying_close").isNull(), F.lit("no_spot"))
        .when(F.col("open_interest").isNull() | (F.col("open_interest") <= 0), F.lit("no_open_interest"))
        .when(dte <= MIN_DAYS_TO_EXPIRY, F.lit("near_expiry"))
    )
    return (
        ranked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("pull_date", "ticker", "option_symbol", "pull_ts_utc", "reason")
    )
