"""Warrant-plus-share positions: daily monitor, mark-to-market and the
to-date lifecycle row.

Positions are a small table (one row per held position). Joins against it
are left to Spark's size check: it is broadcast while small and shuffled
like any other table beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import round_half_away, safe_div

# Spot at or above this fraction of the strike is NEAR_MONEY in the monitor.
NEAR_MONEY_FRACTION = 0.9
# Spot at or above this multiple of the strike is the lifecycle's "in the money".
LIFECYCLE_ITM_MULTIPLE = 1.05
# Days to expiry above which time decay is LOW, above which MEDIUM.
THETA_LOW_DTE = 120
THETA_MEDIUM_DTE = 60

MONITOR_COLUMNS = (
    "pull_date", "position_id", "ticker", "spot", "warrant_strike", "warrant_qty", "warrant_expiry",
    "dte", "intrinsic_total", "moneyness_pct", "distance_to_strike_pct", "moneyness", "theta_regime",
    "share_position_value", "total_position_value", "iv_atm", "iv_percentile_252d", "iv_regime",
    "iv_history_days",
)


def position_monitor(positions: DataFrame, snapshot: DataFrame, iv: DataFrame) -> DataFrame:
    """Per position and snapshot day of its ticker: intrinsic and share
    values, moneyness, theta regime and the NEAR-bucket IV context."""
    spot = F.col("spot")
    k = F.col("warrant_strike")
    dte = F.datediff(F.col("warrant_expiry"), F.col("pull_date"))
    near_iv = iv.filter(F.col("expiry_bucket") == "NEAR").select(
        "pull_date", "ticker", "iv_atm", "iv_percentile_252d", "iv_regime",
        F.col("history_days").alias("iv_history_days"),
    )
    m = positions.join(snapshot.select("pull_date", "ticker", "spot"), "ticker").withColumn("dte", dte)
    intrinsic = F.greatest(F.lit(0.0), spot - k) * F.col("warrant_qty")
    share_value = spot * F.col("share_qty")
    m = m.withColumns(
        {
            "intrinsic_total": intrinsic,
            "moneyness_pct": round_half_away(safe_div(spot - k, k) * F.lit(100), 2),
            "distance_to_strike_pct": round_half_away(safe_div(k - spot, spot) * F.lit(100), 2),
            "moneyness": F.when(spot >= k, F.lit("ITM"))
            .when(spot >= F.lit(NEAR_MONEY_FRACTION) * k, F.lit("NEAR_MONEY"))
            .otherwise(F.lit("OTM")),
            "theta_regime": F.when(F.col("dte") > THETA_LOW_DTE, F.lit("LOW"))
            .when(F.col("dte") > THETA_MEDIUM_DTE, F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")),
            "share_position_value": share_value,
            "total_position_value": intrinsic + share_value,
        }
    )
    return m.join(near_iv, ["pull_date", "ticker"], "left").select(*MONITOR_COLUMNS)


MTM_COLUMNS = (
    "pull_date", "position_id", "ticker", "spot", "warrant_strike", "warrant_expiry", "dte",
    "warrant_mark", "warrant_market_value", "prior_market_value", "daily_unrealized_pnl",
    "implied_vol", "delta", "theta", "vega", "position_delta", "position_theta", "position_vega",
)


def position_marks(facts: DataFrame, positions: DataFrame, greeks: Sequence[str] = ("delta", "theta", "vega")) -> DataFrame:
    """Mark each warrant to the listed call with its strike and expiry; carries
    the quantities held and the named Greeks.

    mark = coalesce(mid, theo, last); value = mark x quantity (no contract
    multiplier); P&L = value - previous value, the whole value on the first
    row. A position whose call is never listed has no rows.
    """
    calls = facts.filter(F.col("option_type") == "call").select(
        "pull_date", "ticker", F.col("strike").alias("warrant_strike"), F.col("expiry").alias("warrant_expiry"),
        "spot", "dte", "mid_price", "theo", "last_trade_price", "implied_vol", *greeks,
    )
    held = positions.select("position_id", "ticker", "warrant_strike", "warrant_expiry", "warrant_qty", "share_qty")
    m = calls.join(held, ["ticker", "warrant_strike", "warrant_expiry"])
    qty = F.col("warrant_qty")
    mark = F.coalesce(F.col("mid_price"), F.col("theo"), F.col("last_trade_price"))
    prev = Window.partitionBy("position_id").orderBy("pull_date")
    m = m.withColumn("warrant_mark", mark).withColumn("warrant_market_value", F.col("warrant_mark") * qty)
    m = m.withColumn("prior_market_value", F.lag("warrant_market_value").over(prev))
    return m.withColumns(
        {
            "daily_unrealized_pnl": F.col("warrant_market_value") - F.coalesce(F.col("prior_market_value"), F.lit(0.0)),
            "position_delta": F.col("delta") * qty,
            "position_theta": F.col("theta") * qty,
            "position_vega": F.col("vega") * qty,
        }
    )


def position_mtm(facts: DataFrame, positions: DataFrame) -> DataFrame:
    """Daily mark, value and P&L of each position (see ``position_marks``)."""
    return position_marks(facts, positions).select(*MTM_COLUMNS)


LIFECYCLE_COLUMNS = (
    "position_id", "pull_date", "spot", "warrant_strike", "warrant_expiry", "dte", "intrinsic_total",
    "moneyness", "theta_regime", "first_observed_date", "first_atm_date", "first_itm_date",
    "peak_spot_date", "peak_spot", "trough_spot_date", "trough_spot", "total_observations",
    "recovery_from_trough", "drawdown_from_peak", "range_position_pct", "time_remaining_pct",
)


def position_lifecycle(monitor: DataFrame) -> DataFrame:
    """One to-date row per position in a single aggregate: the latest
    monitor row plus first-seen, first at-the-money (spot >= K), first
    in-the-money (spot >= 1.05 K), peak and trough with their earliest dates,
    recovery, drawdown, range position and time remaining."""
    spot, k, d = F.col("spot"), F.col("warrant_strike"), F.col("pull_date")
    g = monitor.groupBy("position_id").agg(
        F.max(
            F.struct(
                "pull_date", "spot", "warrant_strike", "warrant_expiry", "dte", "intrinsic_total",
                "moneyness", "theta_regime",
            )
        ).alias("_last"),
        F.min(d).alias("first_observed_date"),
        F.min(F.when(spot >= k, d)).alias("first_atm_date"),
        F.min(F.when(spot >= F.lit(LIFECYCLE_ITM_MULTIPLE) * k, d)).alias("first_itm_date"),
        F.min(F.struct((-spot).alias("neg"), d.alias("d"))).alias("_peak"),
        F.min(F.struct(spot.alias("s"), d.alias("d"))).alias("_trough"),
        F.count(F.lit(1)).alias("total_observations"),
    )
    g = g.select(
        "position_id", "_last.*", "first_observed_date", "first_atm_date", "first_itm_date",
        F.col("_peak.d").alias("peak_spot_date"), (-F.col("_peak.neg")).alias("peak_spot"),
        F.col("_trough.d").alias("trough_spot_date"), F.col("_trough.s").alias("trough_spot"),
        "total_observations",
    )
    remaining = F.datediff(F.col("warrant_expiry"), F.col("pull_date"))
    span = F.datediff(F.col("warrant_expiry"), F.col("first_observed_date"))
    return g.withColumns(
        {
            "recovery_from_trough": F.col("spot") - F.col("trough_spot"),
            "drawdown_from_peak": F.col("peak_spot") - F.col("spot"),
            "range_position_pct": round_half_away(
                safe_div(F.col("spot") - F.col("trough_spot"), F.col("peak_spot") - F.col("trough_spot")) * F.lit(100),
                1,
            ),
            "time_remaining_pct": round_half_away(safe_div(remaining, span) * F.lit(100), 1),
        }
    ).select(*LIFECYCLE_COLUMNS)
