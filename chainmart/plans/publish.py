"""Full rebuild of both marts into stored tables with declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmart.plans.bars import BarsMart
from chainmart.plans.options import OptionsMart
from chainmart.sources.sinks import publish_table
from chainmart.sources.workspace import work_dir

# Columns of each published table, in order.
DECLARED = {
    "trading_calendar": "date_key date, dow int, is_trading_day boolean, is_holiday boolean, is_early_close boolean, holiday_name string, has_fomc boolean, has_nfp boolean, has_cpi boolean, has_earnings boolean, week_of_year int, month int, quarter int, year int",
    "contract_facts": "pull_date date, ticker string, expiry date, strike double, option_type string, option_symbol string, bid double, ask double, mid_price double, last_trade_price double, volume int, open_interest int, implied_vol double, delta double, gamma double, theta double, vega double, rho double, theo double, dte int, spot double, gex_contribution double, series_type string, pull_ts_utc timestamp_ntz",
    "strike_gex": "pull_date date, ticker string, strike double, expiry date, dte int, series_type string, call_gex double, put_gex double, net_gex double, total_oi bigint, avg_iv double, gex_rank int",
    "daily_snapshot": "pull_date date, ticker string, spot double, max_pain_strike double, max_pain_convergence_pct double, net_gex double, top_gex_strike double, pc_ratio double, top_oi_strike_1 double, top_oi_strike_2 double, top_oi_strike_3 double",
    "gex_trend": "pull_date date, ticker string, spot double, net_gex double, max_pain_strike double, pc_ratio double, net_gex_avg_5d double, spot_avg_5d double, pc_ratio_avg_5d double, net_gex_delta_1d double, spot_delta_1d double, gex_regime string, max_pain_distance_pct double, trailing_days bigint",
    "gex_flip_alerts": "pull_date date, ticker string, spot double, net_gex double, prev_net_gex double, gex_regime string, prev_gex_regime string, net_gex_delta_1d double, max_pain_distance_pct double, alert_type string",
    "iv_percentile": "pull_date date, ticker string, expiry_bucket string, spot double, iv_atm double, atm_strike double, history_days bigint, iv_percentile_252d double, iv_avg_trailing double, iv_min_trailing double, iv_max_trailing double, iv_regime string",
    "flow_pressure": "pull_date date, ticker string, expiry date, strike double, option_type string, option_symbol string, spot double, dte int, series_type string, volume int, open_interest int, oi_delta_1d int, delta_weighted_volume double, gamma_weighted_volume double, flow_pressure_label string",
    "flow_summary": "pull_date date, ticker string, total_contracts bigint, total_volume bigint, call_volume bigint, put_volume bigint, volume_call_put_ratio double, unusual_flow_count bigint, unusual_flow_volume bigint, unusual_delta_volume double, position_build_count bigint, position_build_oi_delta bigint, top_build_strike double, flow_signal string",
    "position_monitor": "pull_date date, position_id string, ticker string, spot double, warrant_strike double, warrant_qty int, warrant_expiry date, dte int, intrinsic_total double, moneyness_pct double, distance_to_strike_pct double, moneyness string, theta_regime string, share_position_value double, total_position_value double, iv_atm double, iv_percentile_252d double, iv_regime string, iv_history_days bigint",
    "position_mtm": "pull_date date, position_id string, ticker string, spot double, warrant_strike double, warrant_expiry date, dte int, warrant_mark double, warrant_market_value double, prior_market_value double, daily_unrealized_pnl double, implied_vol double, delta double, theta double, vega double, position_delta double, position_theta double, position_vega double",
    "position_lifecycle": "position_id string, pull_date date, spot double, warrant_strike double, warrant_expiry date, dte int, intrinsic_total double, moneyness string, theta_regime string, first_observed_date date, first_atm_date date, first_itm_date date, peak_spot_date date, peak_spot double, trough_spot_date date, trough_spot double, total_observations bigint, recovery_from_trough double, drawdown_from_peak double, range_position_pct double, time_remaining_pct double",
    "bar_facts": "trade_date date, ticker string, open double, high double, low double, close double, volume bigint, tr double, atr14 double",
    "market_regime": "trade_date date, ticker string, close double, atr14 double, adx14 double, atr_percentile_60d double, regime string",
}


def _columns(schema: StructType) -> list[str]:
    """Columns as text; a wall-clock time is written as a timestamp."""
    return [f"{f.name} {f.dataType.simpleString().replace('timestamp_ntz', 'timestamp')}" for f in schema]


def publish_declared(table: DataFrame, name: str, folder: str, declared: str) -> DataFrame:
    """Replace the stored table ``name``; refuse one that departs from its declared columns."""
    wanted = StructType.fromDDL(declared)
    if _columns(table.schema) != _columns(wanted):
        raise ValueError(f"{name} has columns {_columns(table.schema)}, declared are {_columns(wanted)}")
    return publish_table(table, f"{folder}/{name}", schema=wanted)


def publish_marts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rebuild and replace every table of both marts in ``folder``, the dashboard
    included; one row per table, read from what was stored.

    Later tables are built from the stored ones. A rerun replaces all of them again.
    """
    folder = folder or work_dir(spark, "marts")
    options, bars = OptionsMart(spark, root, out_dir=f"{folder}/_parts", store_cells=True), BarsMart(spark, root, out_dir=f"{folder}/_parts")
    built = {
        "trading_calendar": (options, "calendar"), "contract_facts": (options, "facts"), "strike_gex": (options, "strike_gex"),
        "daily_snapshot": (options, "snapshot"), "gex_trend": (options, "trend"), "gex_flip_alerts": (options, "alerts"),
        "iv_percentile": (options, "iv"), "flow_pressure": (options, "flow"), "flow_summary": (options, "flow_summary"),
        "position_monitor": (options, "monitor"), "position_mtm": (options, "mtm"), "position_lifecycle": (options, "lifecycle"),
        "bar_facts": (bars, "facts"), "market_regime": (bars, "regime"),
    }
    report = None
    for name, (mart, attribute) in built.items():
        stored = publish_declared(getattr(mart, attribute), name, folder, DECLARED[name])
        setattr(mart, attribute, stored)
        date = next(c for c in ("date_key", "trade_date", "pull_date") if c in stored.columns)
        row = stored.agg(F.count(F.lit(1)).alias("row_count"), F.min(date).alias("first_date"), F.max(date).alias("last_date"))
        row = row.select(F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in _columns(stored.schema)]).alias("columns"), "row_count", "first_date", "last_date")
        report = row if report is None else report.unionByName(row)
    publish_table(options.dashboard, f"{folder}/dashboard")
    return report
