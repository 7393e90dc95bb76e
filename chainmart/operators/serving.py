"""Serving queries: latest rows, top-k reports, the wide dashboard and the
briefing labels.

"Latest" is each ticker's own greatest date, found with a per-ticker
aggregate and a semi-join, so no window ever holds a ticker's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, date_col: str = "pull_date", by: str = "ticker") -> DataFrame:
    """Rows of each ``by`` group on that group's greatest ``date_col``."""
    latest = df.groupBy(by).agg(F.max(date_col).alias(date_col))
    return df.join(latest, [by, date_col], "left_semi").select(*df.columns)


def top_gex_latest(strike_gex_rows: DataFrame, k: int = 5) -> DataFrame:
    """Per ticker, the k cells with the largest |net GEX| on its latest day."""
    return (
        latest_rows(strike_gex_rows)
        .filter(F.col("gex_rank") <= k)
        .select("ticker", "pull_date", "gex_rank", "strike", "expiry", "net_gex", "total_oi")
    )


def latest_flow_contracts(facts: DataFrame) -> DataFrame:
    """All facts of the contracts that take part in their ticker's latest flow day.

    A flow row needs an earlier fact row of its contract, so that day is the
    latest on which a contract seen before has a row.
    """
    seen = facts.groupBy("ticker", "option_symbol").agg(F.min("pull_date").alias("first_date"), F.max("pull_date").alias("last_date"))
    latest = latest_rows(seen.filter("last_date > first_date"), "last_date")
    return facts.join(latest.select("ticker", "option_symbol"), ["ticker", "option_symbol"], "left_semi")


def top_flow_latest(flow: DataFrame, k: int = 5) -> DataFrame:
    """Per ticker, on its latest flow day (chosen before the label filter),
    the k unusual-flow or position-build contracts with the largest |OI change|."""
    day = latest_rows(flow).filter(F.col("flow_pressure_label").isin("UNUSUAL_FLOW", "POSITION_BUILD"))
    w = Window.partitionBy("ticker").orderBy(
        F.abs(F.col("oi_delta_1d")).desc(), F.col("strike"), F.col("expiry"), F.col("option_type")
    )
    return (
        day.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "ticker", "pull_date", "rank", "option_symbol", "strike", "expiry", "option_type", "volume",
            "open_interest", "oi_delta_1d", "flow_pressure_label",
        )
    )


def top_oi_latest(facts: DataFrame, k: int = 10) -> DataFrame:
    """Per ticker, the k strikes with most OI on its latest fact day, with
    call and put OI (ties: smaller strike)."""
    day = latest_rows(facts)
    by_strike = day.groupBy("ticker", "pull_date", "strike").agg(
        F.sum("open_interest").cast("bigint").alias("total_oi"),
        F.coalesce(F.sum(F.when(F.col("option_type") == "call", F.col("open_interest"))), F.lit(0)).cast("bigint").alias("call_oi"),
        F.coalesce(F.sum(F.when(F.col("option_type") == "put", F.col("open_interest"))), F.lit(0)).cast("bigint").alias("put_oi"),
    )
    w = Window.partitionBy("ticker").orderBy(F.col("total_oi").desc(), F.col("strike"))
    return (
        by_strike.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("ticker", "pull_date", "rank", "strike", "total_oi", "call_oi", "put_oi")
    )


def briefing_assessment(trend: DataFrame, mtm: DataFrame) -> DataFrame:
    """Label each ticker's latest trend day: dealer stance from the GEX
    regime, max-pain view from the distance (< 3% converging) and whether a
    positive warrant mark exists that day."""
    latest = latest_rows(trend)
    marked = (
        mtm.filter(F.col("warrant_mark") > 0)
        .select("ticker", "pull_date")
        .distinct()
        .withColumn("has_mark", F.lit(True))
    )
    regime = F.col("gex_regime")
    dist = F.col("max_pain_distance_pct")
    return latest.join(marked, ["ticker", "pull_date"], "left").select(
        "ticker", "pull_date", "gex_regime", "max_pain_distance_pct",
        F.when(regime.contains("POSITIVE"), F.lit("stabilizing"))
        .when(regime.contains("NEGATIVE"), F.lit("amplifying"))
        .otherwise(F.lit("neutral"))
        .alias("dealer_stance"),
        F.when(dist < 3, F.lit("converging")).when(dist >= 3, F.lit("diverging")).alias("max_pain_view"),
        F.coalesce(F.col("has_mark"), F.lit(False)).alias("has_mark"),
    )


DASHBOARD_COLUMNS = (
    "pull_date", "ticker", "position_id", "spot", "max_pain_strike", "max_pain_convergence_pct",
    "net_gex", "top_gex_strike", "gex_regime", "net_gex_avg_5d", "net_gex_delta_1d", "spot_delta_1d",
    "gex_alert", "pc_ratio", "top_oi_strike_1", "top_oi_strike_2", "top_oi_strike_3", "warrant_strike",
    "warrant_qty", "warrant_dte", "intrinsic_total", "moneyness", "theta_regime",
    "distance_to_strike_pct", "share_position_value", "total_position_value", "warrant_mark",
    "warrant_market_value", "daily_unrealized_pnl", "warrant_iv", "position_delta", "position_theta",
    "position_vega", "iv_atm", "iv_percentile_252d", "iv_regime", "iv_history_days",
    "unusual_flow_count", "position_build_count", "top_build_strike", "flow_signal",
    "volume_call_put_ratio", "peak_spot", "trough_spot", "recovery_from_trough", "drawdown_from_peak",
    "range_position_pct", "time_remaining_pct",
)
# Calendar attributes of the pull date, added when a calendar is given.
DASHBOARD_CALENDAR_COLUMNS = ("is_trading_day", "has_fomc", "has_nfp", "has_cpi", "has_earnings")


def dashboard(
    snapshot: DataFrame,
    trend: DataFrame,
    alerts: DataFrame,
    monitor: DataFrame,
    mtm: DataFrame,
    flow: DataFrame,
    lifecycle: DataFrame,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """One wide row per day and position (a ticker without positions keeps
    one row with NULL position fields): the snapshot left-joined to the
    trend, alert, monitor (with its NEAR IV), mark, flow summary and
    lifecycle. Lifecycle columns are filled only on each position's latest
    day; missing summaries stay NULL. With a calendar, the pull date's trading-day and event
    flags are appended."""
    day = ["pull_date", "ticker"]
    t = trend.select(*day, "gex_regime", "net_gex_avg_5d", "net_gex_delta_1d", "spot_delta_1d")
    a = alerts.select(*day, F.col("alert_type").alias("gex_alert"))
    m = monitor.select(
        *day, "position_id", "warrant_strike", "warrant_qty", F.col("dte").alias("warrant_dte"),
        "intrinsic_total", "moneyness", "theta_regime", "distance_to_strike_pct", "share_position_value",
        "total_position_value", "iv_atm", "iv_percentile_252d", "iv_regime", "iv_history_days",
    )
    v = mtm.select(
        "pull_date", "position_id", "warrant_mark", "warrant_market_value", "daily_unrealized_pnl",
        F.col("implied_vol").alias("warrant_iv"), "position_delta", "position_theta", "position_vega",
    )
    f = flow.select(
        *day, "unusual_flow_count", "position_build_count", "top_build_strike", "flow_signal", "volume_call_put_ratio"
    )
    lc = lifecycle.select(
        "position_id", "pull_date", "peak_spot", "trough_spot", "recovery_from_trough", "drawdown_from_peak",
        "range_position_pct", "time_remaining_pct",
    )
    wide = (
        snapshot.join(t, day, "left")
        .join(a, day, "left")
        .join(f, day, "left")
        .join(m, day, "left")
        .join(v, ["pull_date", "position_id"], "left")
        .join(lc, ["position_id", "pull_date"], "left")
    )
    if calendar is None:
        return wide.select(*DASHBOARD_COLUMNS)
    flags = calendar.select(F.col("date_key").alias("pull_date"), *DASHBOARD_CALENDAR_COLUMNS)
    return wide.join(flags, "pull_date", "left").select(*DASHBOARD_COLUMNS, *DASHBOARD_CALENDAR_COLUMNS)
