"""Figures that need an option model: missing Greeks, and exposure at other prices.

The model is Black and Scholes' without interest or dividends; a year has 365 days.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chainmart.functions import gex_contribution
from chainmart.operators.exposure import DAY, day_spot

YEAR_DAYS = 365
LARGEST_VOL = 5.0
LEAST_TIME_VALUE = 0.01
"""A price hardly above the intrinsic value says nothing about volatility."""
HALVINGS = 60
FLIP_LEVELS = range(80, 121)
MODELLED = ("implied_vol", "delta", "gamma")

_erfc = np.frompyfunc(math.erfc, 1, 1)


def _below(x: np.ndarray) -> np.ndarray:
    """Share of the normal distribution below x."""
    return 0.5 * _erfc(-x / math.sqrt(2)).astype(float)


def _d1(spot: np.ndarray, strike: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.log(spot / strike) / spread + spread / 2


def time_value(spot: np.ndarray, strike: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Price above the intrinsic value, the same for a call and a put.

    It is the whole price of whichever of the two is out of the money. ``spread`` is
    the volatility times the root of the years left.
    """
    side = np.where(strike >= spot, 1.0, -1.0)
    d1 = _d1(spot, strike, spread)
    return side * (spot * _below(side * d1) - strike * _below(side * (d1 - spread)))


def implied_vol(spot: np.ndarray, strike: np.ndarray, years: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Volatility up to ``LARGEST_VOL`` that gives the wanted time value, NaN if none does."""
    low, high, root = np.zeros(len(spot)), np.full(len(spot), LARGEST_VOL), np.sqrt(years)
    found = time_value(spot, strike, high * root) >= wanted
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        under = time_value(spot, strike, middle * root) < wanted
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return np.where(found, high, np.nan)


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in MODELLED]))
def _model(spot: pd.Series, strike: pd.Series, days: pd.Series, call: pd.Series, vol: pd.Series, wanted: pd.Series) -> pd.DataFrame:
    """Volatility (solved for where it is missing), delta and gamma; all missing where there is no volatility."""
    out = np.full((3, len(spot)), np.nan)
    s, k, years, sigma, value = (x.to_numpy(float, na_value=np.nan) for x in (spot, strike, days / YEAR_DAYS, vol, wanted))
    usable = (s > 0) & (k > 0) & (years > 0) & call.notna().to_numpy()
    sigma = sigma.copy()
    solve = np.flatnonzero(usable & np.isnan(sigma) & ~np.isnan(value))
    sigma[solve] = implied_vol(s[solve], k[solve], years[solve], value[solve])
    at = np.flatnonzero(usable & (sigma > 0))
    spread = sigma[at] * np.sqrt(years[at])
    d1 = _d1(s[at], k[at], spread)
    put = ~call.iloc[at].to_numpy(bool)
    out[:, at] = sigma[at], _below(d1) - put, np.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi) / (s[at] * spread)
    return pd.DataFrame(out.T, columns=list(MODELLED))


def greeks_repair(facts: DataFrame) -> DataFrame:
    """Contracts that lack implied volatility, delta or gamma, with the missing ones filled in.

    A volatility of 0 or less counts as missing. ``source`` tells where the volatility
    comes from: 'feed', 'price' (the one at which the model gives the mid price) or
    'none', and then what was missing stays NULL. Values that were there are kept.
    """
    fed = F.when(F.col("implied_vol") > 0, F.col("implied_vol"))
    call = F.when(F.col("option_type").isNotNull(), F.col("option_type") == "call")
    moved = F.col("spot") - F.col("strike")
    above = F.round(F.col("mid_price") - F.greatest(F.when(call, moved).otherwise(-moved), F.lit(0.0)), 6)
    wanted = F.when(fed.isNull() & (above >= LEAST_TIME_VALUE), above)
    lacking = facts.filter(fed.isNull() | F.col("delta").isNull() | F.col("gamma").isNull())
    rows = lacking.withColumn("model", _model("spot", "strike", "dte", call, fed, wanted))

    def model(name: str) -> Column:
        return F.nanvl(F.col(f"model.{name}"), F.lit(None).cast("double"))

    filled = rows.withColumns({
        "source": F.when(model("implied_vol").isNull(), "none").when(fed.isNotNull(), "feed").otherwise("price"),
        "implied_vol": F.coalesce(fed, model("implied_vol")),
        "delta": F.coalesce("delta", model("delta")),
        "gamma": F.coalesce("gamma", model("gamma")),
    })
    gex = gex_contribution(F.col("gamma"), F.col("open_interest"), F.col("spot"), F.col("option_type"))
    return filled.select(*DAY, "option_symbol", "implied_vol", "delta", "gamma", gex.alias("gex_contribution"), "source")


def _exposure_at(price: Column) -> Column:
    """One contract's signed gamma exposure if the underlying stood at ``price``."""
    spread = F.col("spread")
    d1 = F.ln(price / F.col("strike")) / spread + spread / 2
    gamma = F.exp(-d1 * d1 / 2) / (math.sqrt(2 * math.pi) * price * spread)
    return gex_contribution(gamma, F.col("open_interest"), price, F.col("option_type"))


def gamma_flip_level(facts: DataFrame, levels: range = FLIP_LEVELS) -> DataFrame:
    """Per ticker-day: the price nearest to spot at which the total exposure changes sign.

    The exposure is worked out at ``levels`` percent of spot, as one sum a level in a
    single aggregation, and taken as a straight line between them. The level is NULL
    if the sign never changes.
    """
    spots = day_spot(facts).filter(F.col("spot") > 0)
    spread = F.col("implied_vol") * F.sqrt(F.col("dte") / YEAR_DAYS)
    usable = facts.filter((F.col("implied_vol") > 0) & (F.col("strike") > 0)).select(*DAY, "strike", "option_type", "open_interest", spread.alias("spread"))
    spot = F.col("spot")
    sums = [F.sum(_exposure_at(spot * (p / 100))).alias(f"at_{p}") for p in levels]
    days = usable.join(spots, list(DAY)).groupBy(*DAY, "spot").agg(F.sum(_exposure_at(spot)).alias("spot_gex"), *sums)

    curve = F.array(*[F.struct((spot * (p / 100)).alias("price"), F.col(f"at_{p}").alias("gex")) for p in levels])
    drawn = days.select(*DAY, "spot", "spot_gex", F.filter(curve, lambda x: x["gex"] != 0).alias("curve"))

    def crossing(x: Column, i: Column) -> Column:
        following = F.get("curve", i + 1)
        zero = x["price"] + (following["price"] - x["price"]) * x["gex"] / (x["gex"] - following["gex"])
        return F.when(F.signum(x["gex"]) != F.signum(following["gex"]), F.struct(F.abs(zero - spot).alias("away"), zero.alias("price")))

    flip = F.array_min(F.transform("curve", crossing))["price"]
    found = drawn.select(*DAY, "spot", "spot_gex", flip.alias("flip_level"))
    return found.withColumn("flip_distance_pct", (F.col("flip_level") - spot) / spot * 100)
