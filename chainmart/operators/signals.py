"""Time-series signals on option history: GEX trend and flip alerts, ATM IV
and its trailing percentile, contract flow pressure and its daily summary.

Windows over a ticker's history run on tables with one row per ticker-day
(or per contract-day), so each window partition is bounded by the number of
trading days, never by the width of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import round_half_away, safe_div

# Trailing window of the GEX trend, in calendar days before the row's date.
TREND_DAYS = 5
# Trailing window of the IV percentile, in calendar days, and the history it needs.
IV_WINDOW_DAYS = 365
IV_MIN_OBS = 252
# Flow thresholds.
UNUSUAL_MIN_VOLUME = 500
UNUSUAL_VOLUME_TO_OI = 0.5
BUILD_MIN_OI_DELTA = 100
HIGH_ACTIVITY_COUNT = 5
MODERATE_ACTIVITY_COUNT = 2

TREND_COLUMNS = (
    "pull_date", "ticker", "spot", "net_gex", "max_pain_strike", "pc_ratio", "net_gex_avg_5d",
    "spot_avg_5d", "pc_ratio_avg_5d", "net_gex_delta_1d", "spot_delta_1d", "gex_regime",
    "max_pain_distance_pct", "trailing_days",
)


def _by_day(days_before: int, days_after: int = 0, part=("ticker",)):
    return Window.partitionBy(*part).orderBy(F.unix_date(F.col("pull_date"))).rangeBetween(-days_before, days_after)


def gex_trend(snapshot: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Trailing means over [d - days, d] (six calendar dates by default),
    day-over-day changes against the previous row, unrounded max-pain
    distance and the GEX regime label."""
    w = _by_day(days)
    prev = Window.partitionBy("ticker").orderBy("pull_date")
    net = F.col("net_gex")
    avg = F.col("net_gex_avg_5d")
    t = snapshot.select(
        "pull_date", "ticker", "spot", "net_gex", "max_pain_strike", "pc_ratio",
        F.avg("net_gex").over(w).alias("net_gex_avg_5d"),
        F.avg("spot").over(w).alias("spot_avg_5d"),
        F.avg("pc_ratio").over(w).alias("pc_ratio_avg_5d"),
        (net - F.lag("net_gex").over(prev)).alias("net_gex_delta_1d"),
        (F.col("spot") - F.lag("spot").over(prev)).alias("spot_delta_1d"),
        F.when(
            F.col("spot") != 0, F.abs(F.col("spot") - F.col("max_pain_strike")) / F.col("spot") * F.lit(100)
        ).alias("max_pain_distance_pct"),
        F.count(F.lit(1)).over(w).alias("trailing_days"),
    )
    regime = (
        F.when((net > 0) & (net > avg), F.lit("POSITIVE_EXPANDING"))
        .when(net > 0, F.lit("POSITIVE_STABLE"))
        .when((net < 0) & (net < avg), F.lit("NEGATIVE_EXPANDING"))
        .when(net < 0, F.lit("NEGATIVE_STABLE"))
        .otherwise(F.lit("NEUTRAL"))
    )
    return t.withColumn("gex_regime", regime).select(*TREND_COLUMNS)


def gex_flip_alerts(trend: DataFrame) -> DataFrame:
    """Alert on a sign flip, a worsening negative GEX or a regime change.

    The previous row is found before rows with fewer than two trailing days
    are filtered out, so the filter never changes what "previous" means.
    """
    prev = Window.partitionBy("ticker").orderBy("pull_date")
    t = trend.withColumns(
        {"prev_net_gex": F.lag("net_gex").over(prev), "prev_gex_regime": F.lag("gex_regime").over(prev)}
    )
    net, before = F.col("net_gex"), F.col("prev_net_gex")
    alert = (
        F.when((before < 0) & (net > 0), F.lit("GEX_FLIP_POSITIVE"))
        .when((before > 0) & (net < 0), F.lit("GEX_FLIP_NEGATIVE"))
        .when((net < 0) & (F.col("net_gex_delta_1d") < 0), F.lit("NEGATIVE_GEX_WORSENING"))
        .when(
            F.col("prev_gex_regime").isNotNull() & (F.col("prev_gex_regime") != F.col("gex_regime")),
            F.lit("REGIME_CHANGE"),
        )
        .otherwise(F.lit("NO_ALERT"))
    )
    return (
        t.withColumn("alert_type", alert)
        .filter(F.col("trailing_days") >= 2)
        .select(
            "pull_date", "ticker", "spot", "net_gex", "prev_net_gex", "gex_regime", "prev_gex_regime",
            "net_gex_delta_1d", "max_pain_distance_pct", "alert_type",
        )
    )


def expiry_bucket(dte):
    return (
        F.when(dte.between(7, 45), F.lit("NEAR"))
        .when(dte.between(46, 90), F.lit("MID"))
        .when(dte > 90, F.lit("FAR"))
    )


def atm_iv(facts: DataFrame) -> DataFrame:
    """Per day and DTE bucket: IV of the MONTHLY call nearest the money
    (then shortest DTE, smaller strike, earlier expiry)."""
    group = ["pull_date", "ticker", "expiry_bucket"]
    calls = facts.filter(
        (F.col("series_type") == "MONTHLY") & (F.col("option_type") == "call") & (F.col("implied_vol") > 0)
    ).select(
        "pull_date", "ticker", "strike", "expiry", "dte", "implied_vol", "spot",
        expiry_bucket(F.col("dte")).alias("expiry_bucket"),
        F.abs(F.col("strike") - F.col("spot")).alias("_dist"),
    ).filter(F.col("expiry_bucket").isNotNull())
    w = Window.partitionBy(*group).orderBy("_dist", "dte", "strike", "expiry")
    return calls.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        *group, "spot", F.col("implied_vol").alias("iv_atm"), F.col("strike").alias("atm_strike"), "dte"
    )


# Trailing IV means are taken on exact decimals, so that the order of summation
# never shows in them.
EXACT = "decimal(24,12)"

IV_COLUMNS = (
    "pull_date", "ticker", "expiry_bucket", "spot", "iv_atm", "atm_strike", "history_days",
    "iv_percentile_252d", "iv_avg_trailing", "iv_min_trailing", "iv_max_trailing", "iv_regime",
)


def _iv_regime(p, n, min_obs):
    return (
        F.when(n < min_obs, F.lit("INSUFFICIENT_DATA"))
        .when(p < 25, F.lit("IV_LOW"))
        .when(p > 75, F.lit("IV_HIGH"))
        .otherwise(F.lit("IV_NORMAL"))
    )


def iv_percentile(atm: DataFrame, days: int = IV_WINDOW_DAYS, min_obs: int = IV_MIN_OBS) -> DataFrame:
    """Trailing percentile of ATM IV per ticker and bucket over [d - days, d].

    percentile = 100 * (window rows with a lower IV) / (n - 1), reported at
    2 dp once n >= min_obs; the regime is judged on the unrounded value. The
    window holds at most days + 1 values, gathered once per row. The mean is
    rounded half away from zero at 6 dp.
    """
    w = _by_day(days, part=("ticker", "expiry_bucket"))
    a = atm.withColumns(
        {
            "history_days": F.count(F.lit(1)).over(w),
            "_avg": F.avg(F.col("iv_atm").cast(EXACT)).over(w),
            "iv_min_trailing": F.min("iv_atm").over(w),
            "iv_max_trailing": F.max("iv_atm").over(w),
            "_hist": F.collect_list("iv_atm").over(w),
        }
    )
    n = F.col("history_days")
    below = F.size(F.filter(F.col("_hist"), lambda x: x < F.col("iv_atm")))
    p = F.when((n >= min_obs) & (n > 1), F.lit(100.0) * below / (n - 1))
    return (
        a.withColumn("_p", p)
        .withColumns(
            {
                "iv_percentile_252d": round_half_away(F.col("_p"), 2),
                "iv_avg_trailing": round_half_away(F.col("_avg").cast("double"), 6),
                "iv_regime": _iv_regime(F.col("_p"), n, min_obs),
            }
        )
        .select(*IV_COLUMNS)
    )


def iv_percentile_approx(
    atm: DataFrame, days: int = IV_WINDOW_DAYS, min_obs: int = IV_MIN_OBS, points: int = 400, accuracy: int = 10000
) -> DataFrame:
    """Trailing ATM IV percentile from a quantile sketch of each window.

    Each row's trailing window is summarised by ``points + 1`` approximate
    quantiles (memory bounded by the sketch, not by the window length); the
    share of quantile points below today's IV estimates the share of lower
    values to within 1 / points, and the n / (n - 1) rescaling matches the
    exact definition. With the defaults the percentile stays within about
    0.26 points of the exact one. Counts, mean, min and max are exact.
    """
    w = _by_day(days, part=("ticker", "expiry_bucket"))
    probs = [i / points for i in range(points + 1)]
    a = atm.withColumns(
        {
            "history_days": F.count(F.lit(1)).over(w),
            "_avg": F.avg(F.col("iv_atm").cast(EXACT)).over(w),
            "iv_min_trailing": F.min("iv_atm").over(w),
            "iv_max_trailing": F.max("iv_atm").over(w),
            "_q": F.percentile_approx("iv_atm", probs, accuracy).over(w),
        }
    )
    n = F.col("history_days")
    below = F.greatest(F.size(F.filter(F.col("_q"), lambda q: q < F.col("iv_atm"))) - F.lit(1), F.lit(0))
    share = below / F.lit(float(points))
    p = F.when((n >= min_obs) & (n > 1), F.least(F.lit(100.0), share * n / (n - 1) * F.lit(100.0)))
    return (
        a.withColumn("_p", p)
        .withColumns(
            {
                "iv_percentile_252d": round_half_away(F.col("_p"), 2),
                "iv_avg_trailing": round_half_away(F.col("_avg").cast("double"), 6),
                "iv_regime": _iv_regime(F.col("_p"), n, min_obs),
            }
        )
        .select(*IV_COLUMNS)
    )


FLOW_COLUMNS = (
    "pull_date", "ticker", "expiry", "strike", "option_type", "option_symbol", "spot", "dte",
    "series_type", "volume", "open_interest", "oi_delta_1d", "delta_weighted_volume",
    "gamma_weighted_volume", "flow_pressure_label",
)


def flow_label(volume, oi, oi_delta):
    return (
        F.when(
            (volume >= UNUSUAL_MIN_VOLUME) & (oi > 0) & (volume >= F.lit(UNUSUAL_VOLUME_TO_OI) * oi),
            F.lit("UNUSUAL_FLOW"),
        )
        .when(oi_delta >= BUILD_MIN_OI_DELTA, F.lit("POSITION_BUILD"))
        .when((volume > 0) & (oi_delta <= 0), F.lit("TRADING_CHURN"))
        .otherwise(F.lit("NORMAL"))
    )


def flow_pressure(facts: DataFrame) -> DataFrame:
    """Per contract and day after its first: OI change since the contract's
    previous fact row (however old), Greek-weighted volume and a label."""
    w = Window.partitionBy("ticker", "option_symbol").orderBy("pull_date")
    f = facts.withColumns(
        {"_prev_oi": F.lag("open_interest").over(w), "_seen": F.lag(F.lit(1)).over(w)}
    ).filter(F.col("_seen").isNotNull())
    f = f.withColumns(
        {
            "oi_delta_1d": F.col("open_interest") - F.col("_prev_oi"),
            "delta_weighted_volume": F.col("volume") * F.abs(F.coalesce(F.col("delta"), F.lit(0.0))),
            "gamma_weighted_volume": F.col("volume") * F.abs(F.coalesce(F.col("gamma"), F.lit(0.0))),
        }
    )
    return f.withColumn(
        "flow_pressure_label", flow_label(F.col("volume"), F.col("open_interest"), F.col("oi_delta_1d"))
    ).select(*FLOW_COLUMNS)


FLOW_SUMMARY_COLUMNS = (
    "pull_date", "ticker", "total_contracts", "total_volume", "call_volume", "put_volume",
    "volume_call_put_ratio", "unusual_flow_count", "unusual_flow_volume", "unusual_delta_volume",
    "position_build_count", "position_build_oi_delta", "top_build_strike", "flow_signal",
)


def flow_summary(flow: DataFrame) -> DataFrame:
    """One conditional aggregate per ticker-day over the flow rows."""
    label = F.col("flow_pressure_label")
    unusual = label == "UNUSUAL_FLOW"
    build = label == "POSITION_BUILD"
    vol = F.col("volume").cast("bigint")

    def total(cond, col, zero):
        return F.coalesce(F.sum(F.when(cond, col)), zero)

    s = flow.groupBy("pull_date", "ticker").agg(
        F.count(F.lit(1)).alias("total_contracts"),
        F.coalesce(F.sum(vol), F.lit(0).cast("bigint")).alias("total_volume"),
        total(F.col("option_type") == "call", vol, F.lit(0).cast("bigint")).alias("call_volume"),
        total(F.col("option_type") == "put", vol, F.lit(0).cast("bigint")).alias("put_volume"),
        F.count_if(unusual).alias("unusual_flow_count"),
        total(unusual, vol, F.lit(0).cast("bigint")).alias("unusual_flow_volume"),
        total(unusual, F.col("delta_weighted_volume"), F.lit(0.0)).alias("unusual_delta_volume"),
        F.count_if(build).alias("position_build_count"),
        total(build, F.col("oi_delta_1d").cast("bigint"), F.lit(0).cast("bigint")).alias("position_build_oi_delta"),
        F.min(F.when(build, F.struct((-F.abs(F.col("oi_delta_1d").cast("bigint"))).alias("k"), "strike", "expiry"))).alias("_top"),
    )
    n = F.col("unusual_flow_count")
    return s.withColumns(
        {
            "volume_call_put_ratio": round_half_away(safe_div(F.col("call_volume"), F.col("put_volume")), 2),
            "top_build_strike": F.col("_top.strike"),
            "flow_signal": F.when(n >= HIGH_ACTIVITY_COUNT, F.lit("HIGH_ACTIVITY"))
            .when(n >= MODERATE_ACTIVITY_COUNT, F.lit("MODERATE_ACTIVITY"))
            .otherwise(F.lit("NORMAL")),
        }
    ).select(*FLOW_SUMMARY_COLUMNS)
