"""Daily bar indicators: true range, ATR, directional index, ADX, ATR
percentile and the market regime label, plus the Wilder-smoothed forms.

Every window is partitioned by ticker and ordered by trade date; a ticker's
bars are one row per trading day, so each partition stays small however many
instruments there are. The simple-mean indicators are frame averages; only the
recursive Wilder forms need per-ticker Python (grouped pandas over Arrow).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from chainmart.functions import round_half_away

PERIOD = 14
ADX_TREND = 25.0
PCT_LOW = 25.0
PCT_HIGH = 75.0

BAR_FACT_COLUMNS = ("trade_date", "ticker", "open", "high", "low", "close", "volume", "tr", "atr14")


def _series(part=("ticker",)):
    return Window.partitionBy(*part).orderBy("trade_date")


# Among bars of one key loaded at the same time, prefer one with a close,
# then the larger value of each column in this order (NULLs last).
TIE_PREFERENCE = ("close", "high", "low", "open", "volume", "provider", "source_symbol")


def latest_bars(bar_history: DataFrame) -> DataFrame:
    """One bar per (ticker, trade_date): the one loaded last."""
    w = Window.partitionBy("ticker", "trade_date").orderBy(
        F.col("pull_ts_utc").desc(),
        *[F.col(c).desc_nulls_last() for c in TIE_PREFERENCE],
    )
    return bar_history.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def true_range_col(high, low, prev_close):
    """Greatest of high - low, |high - prev close|, |low - prev close|,
    ignoring NULL terms (so high - low on a first bar)."""
    return F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))


def true_range(bars: DataFrame) -> DataFrame:
    """Add the unrounded true range ``tr`` to one-bar-per-day rows."""
    return bars.withColumn("tr", true_range_col(F.col("high"), F.col("low"), F.lag("close").over(_series())))


def atr(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Add ``atr``: the simple mean of ``tr`` over the bar and its
    period - 1 predecessors, NULL until a full window exists."""
    w = _series()
    return bars.withColumn(
        "atr",
        F.when(F.row_number().over(w) >= period, F.avg("tr").over(w.rowsBetween(-(period - 1), 0))),
    )


def bar_facts(bar_history: DataFrame, period: int = PERIOD) -> DataFrame:
    """True range and simple ``period``-bar ATR per bar, both at 4 dp; ATR is
    NULL for a ticker's first period - 1 bars."""
    bars = atr(true_range(latest_bars(bar_history)), period)
    return bars.select(
        "trade_date", "ticker", "open", "high", "low", "close", "volume",
        round_half_away(F.col("tr"), 4).alias("tr"),
        round_half_away(F.col("atr"), 4).alias("atr14"),
    )


def directional_index(facts: DataFrame, period: int = PERIOD) -> DataFrame:
    """+DM/-DM and +DI, -DI, DX on simple ``period``-row means, over the bars
    left after the ATR warm-up (dropped first, so the first kept bar has no
    previous bar). Zero divisors give 0."""
    w = _series()
    kept = facts.filter(F.col("atr14").isNotNull())
    up = F.col("high") - F.lag("high").over(w)
    down = F.lag("low").over(w) - F.col("low")
    d = kept.withColumns({"_up": up, "_down": down})
    d = d.withColumns(
        {
            "plus_dm": F.when((F.col("_up") > F.col("_down")) & (F.col("_up") > 0), F.col("_up")).otherwise(F.lit(0.0)),
            "minus_dm": F.when((F.col("_down") > F.col("_up")) & (F.col("_down") > 0), F.col("_down")).otherwise(F.lit(0.0)),
        }
    )
    frame = w.rowsBetween(-(period - 1), 0)
    mean_tr = F.avg("tr").over(frame)
    d = d.withColumns(
        {
            "plus_di": F.when(mean_tr == 0, F.lit(0.0)).otherwise(F.avg("plus_dm").over(frame) / mean_tr * F.lit(100)),
            "minus_di": F.when(mean_tr == 0, F.lit(0.0)).otherwise(F.avg("minus_dm").over(frame) / mean_tr * F.lit(100)),
        }
    )
    total = F.col("plus_di") + F.col("minus_di")
    d = d.withColumn(
        "dx",
        F.when(total == 0, F.lit(0.0)).otherwise(F.abs(F.col("plus_di") - F.col("minus_di")) / total * F.lit(100)),
    )
    return d.select("trade_date", "ticker", "close", "atr14", "plus_dm", "minus_dm", "plus_di", "minus_di", "dx")


def adx(di: DataFrame, period: int = PERIOD) -> DataFrame:
    """Simple ``period``-row mean of DX at 2 dp; partial windows at the start."""
    frame = _series().rowsBetween(-(period - 1), 0)
    return di.withColumn("adx14", round_half_away(F.avg("dx").over(frame), 2))


def atr_percentile(facts: DataFrame) -> DataFrame:
    """Percent rank of ATR within the ticker's whole post-warm-up history
    (ties share the lowest rank), x100 at 2 dp; 0 for a single bar."""
    below = F.rank().over(Window.partitionBy("ticker").orderBy("atr14")) - 1
    others = F.count(F.lit(1)).over(Window.partitionBy("ticker")) - 1
    # Multiplied before the division, so that halves round as the exact value would.
    rank = F.when(others == 0, F.lit(0.0)).otherwise(F.lit(100.0) * below / others)
    return facts.filter(F.col("atr14").isNotNull()).withColumn("atr_percentile_60d", round_half_away(rank, 2))


def atr_percentile_approx(facts: DataFrame, quantiles: int = 1000, accuracy: int = 100000) -> DataFrame:
    """Whole-history ATR percent rank from a per-ticker quantile sketch.

    Each ticker's ATR distribution is summarised by ``quantiles + 1``
    approximate quantiles (a mergeable sketch aggregated map-side, so no
    ticker's history is sorted in one task). A bar's rank is the share of
    quantile points below its ATR, rescaled by n / (n - 1) like the exact
    percent rank; with the defaults the error stays within about
    100 / quantiles points plus the sketch's 1 / accuracy.
    """
    kept = facts.filter(F.col("atr14").isNotNull())
    probs = [i / quantiles for i in range(quantiles + 1)]
    sketch = kept.groupBy("ticker").agg(
        F.percentile_approx("atr14", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n")
    )
    below = F.size(F.filter(F.col("_q"), lambda q: q < F.col("atr14"))) - F.lit(1)
    share = F.greatest(below, F.lit(0)) / F.lit(float(quantiles))
    n = F.col("_n")
    pct = F.when(n <= 1, F.lit(0.0)).otherwise(F.least(F.lit(100.0), share * n / (n - 1) * F.lit(100)))
    return (
        kept.join(sketch, "ticker")
        .withColumn("atr_percentile_60d", round_half_away(pct, 2))
        .select("trade_date", "ticker", "atr14", "atr_percentile_60d")
    )


def atr_percentile_trailing(facts: DataFrame, rows: int = 60) -> DataFrame:
    """Causal ATR percentile: rank among the current and previous rows - 1
    post-warm-up bars; later bars never change earlier values."""
    frame = _series().rowsBetween(-(rows - 1), 0)
    kept = facts.filter(F.col("atr14").isNotNull()).withColumns(
        {"window_rows": F.count(F.lit(1)).over(frame), "_w": F.collect_list("atr14").over(frame)}
    )
    below = F.size(F.filter(F.col("_w"), lambda x: x < F.col("atr14")))
    n = F.col("window_rows")
    return kept.select(
        "trade_date", "ticker", "atr14", "window_rows",
        F.when(n > 1, round_half_away(F.lit(100.0) * below / (n - 1), 2)).alias("atr_percentile_trailing"),
    )


def regime_label(adx_col, pct_col, trend=ADX_TREND, low=PCT_LOW, high=PCT_HIGH):
    return (
        F.when((adx_col >= trend) & (pct_col > high), F.lit("STRONG_TREND"))
        .when(adx_col >= trend, F.lit("TRENDING"))
        .when(pct_col < low, F.lit("LOW_VOL_RANGE"))
        .otherwise(F.lit("RANGING"))
    )


REGIME_COLUMNS = ("trade_date", "ticker", "close", "atr14", "adx14", "atr_percentile_60d", "regime")


def market_regime(
    facts: DataFrame, period: int = PERIOD, trend: float = ADX_TREND, low: float = PCT_LOW, high: float = PCT_HIGH
) -> DataFrame:
    """Regime per post-warm-up bar from the rounded ADX and ATR percentile.

    DI, ADX and the percent rank are computed on the same ticker-partitioned
    rows, so the three need one shuffle and no joins.
    """
    ranked = atr_percentile(adx(directional_index(facts, period), period))
    return ranked.withColumn(
        "regime", regime_label(F.col("adx14"), F.col("atr_percentile_60d"), trend, low, high)
    ).select(*REGIME_COLUMNS)


WILDER_ATR_SCHEMA = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("ticker", StringType()),
        StructField("tr", DoubleType()),
        StructField("wilder_atr", DoubleType()),
    ]
)

WILDER_ADX_SCHEMA = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("ticker", StringType()),
        StructField("plus_di", DoubleType()),
        StructField("minus_di", DoubleType()),
        StructField("dx", DoubleType()),
        StructField("adx", DoubleType()),
    ]
)


def wilder_kernel(kind: str, period: int):
    """The per-ticker pandas function for ``applyInPandas``.

    Everything it calls is defined inside, so executors can unpickle it
    without this package being installed on them.
    """

    def true_range(pdf):
        high = pdf["high"].to_numpy(dtype=float)
        low = pdf["low"].to_numpy(dtype=float)
        prev_close = pdf["close"].shift(1).to_numpy(dtype=float)
        terms = np.vstack([high - low, np.abs(high - prev_close), np.abs(low - prev_close)])
        all_nan = np.isnan(terms).all(axis=0)
        out = np.full(len(pdf), np.nan)
        out[~all_nan] = np.nanmax(terms[:, ~all_nan], axis=0)
        return out

    def wilder_average(x, first):
        # Seed with the mean of x[first : first + period], then
        # avg(t) = ((period - 1) * avg(t - 1) + x(t)) / period; NaN propagates.
        out = np.full(len(x), np.nan)
        seed = first + period - 1
        if len(x) <= seed:
            return out
        out[seed] = np.mean(x[first : seed + 1])
        for t in range(seed + 1, len(x)):
            out[t] = ((period - 1) * out[t - 1] + x[t]) / period
        return out

    def wilder_sum(x):
        # S at bar period + 1 is the sum over bars 2..period + 1, then
        # S(t) = S(t - 1) - S(t - 1) / period + x(t).
        out = np.full(len(x), np.nan)
        if len(x) <= period:
            return out
        out[period] = np.sum(x[1 : period + 1])
        for t in range(period + 1, len(x)):
            out[t] = out[t - 1] - out[t - 1] / period + x[t]
        return out

    def ratio(num, den):
        with np.errstate(divide="ignore", invalid="ignore"):
            out = np.where(den == 0, 0.0, num / np.where(den == 0, 1.0, den))
        return np.where(np.isnan(num) | np.isnan(den), np.nan, out)

    def atr_group(pdf):
        pdf = pdf.sort_values("trade_date").reset_index(drop=True)
        tr = true_range(pdf)
        return pd.DataFrame(
            {"trade_date": pdf["trade_date"], "ticker": pdf["ticker"], "tr": tr, "wilder_atr": wilder_average(tr, 0)}
        )

    def adx_group(pdf):
        pdf = pdf.sort_values("trade_date").reset_index(drop=True)
        high = pdf["high"].to_numpy(dtype=float)
        low = pdf["low"].to_numpy(dtype=float)
        up = high - np.concatenate([[np.nan], high[:-1]])
        down = np.concatenate([[np.nan], low[:-1]]) - low
        with np.errstate(invalid="ignore"):
            plus_dm = np.where((up > down) & (up > 0), up, 0.0)
            minus_dm = np.where((down > up) & (down > 0), down, 0.0)
        s_tr, s_p, s_m = (wilder_sum(v) for v in (true_range(pdf), plus_dm, minus_dm))
        plus_di = 100.0 * ratio(s_p, s_tr)
        minus_di = 100.0 * ratio(s_m, s_tr)
        dx = 100.0 * ratio(np.abs(plus_di - minus_di), plus_di + minus_di)
        return pd.DataFrame(
            {
                "trade_date": pdf["trade_date"], "ticker": pdf["ticker"], "plus_di": plus_di,
                "minus_di": minus_di, "dx": dx, "adx": wilder_average(dx, period),
            }
        )

    return atr_group if kind == "atr" else adx_group


def wilder_atr(bar_history: DataFrame, period: int = PERIOD) -> DataFrame:
    """Wilder-smoothed ATR per ticker (recursive, unrounded). Each ticker's
    bars (one per trading day) are one Arrow batch for a short numpy loop."""
    bars = latest_bars(bar_history).select("ticker", "trade_date", "high", "low", "close")
    return bars.groupBy("ticker").applyInPandas(wilder_kernel("atr", period), WILDER_ATR_SCHEMA)


def wilder_adx(bar_history: DataFrame, period: int = PERIOD) -> DataFrame:
    """Wilder-smoothed +DI, -DI, DX and ADX per ticker (recursive, unrounded)."""
    bars = latest_bars(bar_history).select("ticker", "trade_date", "high", "low", "close")
    return bars.groupBy("ticker").applyInPandas(wilder_kernel("adx", period), WILDER_ADX_SCHEMA)


def regime_changes(regime: DataFrame) -> DataFrame:
    """Bars whose regime label differs from the instrument's previous
    labelled bar, with the previous label and date."""
    w = _series()
    return (
        regime.withColumns({"prev_regime": F.lag("regime").over(w), "prev_trade_date": F.lag("trade_date").over(w)})
        .filter(F.col("prev_regime").isNotNull() & (F.col("prev_regime") != F.col("regime")))
        .select("trade_date", "ticker", "prev_trade_date", "prev_regime", "regime", "adx14", "atr_percentile_60d")
    )
