"""The daily briefing as one row per ticker.

Each part is bounded per ticker (the latest day's dashboard rows, at most
five exposure cells and five flow contracts, two weeks of events), so the
per-ticker lists are small however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.operators import exposure, serving, signals

EVENT_DAYS = 14


def ticker_events(days: DataFrame, events: DataFrame, horizon: int = EVENT_DAYS) -> DataFrame:
    """Events in [d, d + horizon] for each (ticker, d): market-wide events
    and the ticker's own. Each ticker's horizon is expanded to its dates;
    market-wide events join on date, a ticker's own on ticker and date."""
    spans = days.select(
        "ticker", F.explode(F.sequence(F.col("pull_date"), F.date_add(F.col("pull_date"), horizon))).alias("event_date")
    )
    ev = events.select("ticker", "event_date", "event_id", "event_type", "event_name", "impact")
    shared = spans.join(ev.filter(F.col("ticker").isNull()).drop("ticker"), "event_date")
    joined = spans.join(ev, ["ticker", "event_date"]).unionByName(shared)
    return joined.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("event_date", "event_id", "event_type", "event_name", "impact"))).alias(
            "upcoming_events"
        )
    )


def daily_briefing(mart) -> DataFrame:
    board = serving.latest_rows(mart.dashboard)
    latest = board.select("ticker", "pull_date").distinct()
    rows = board.groupBy("ticker", "pull_date").agg(
        F.sort_array(F.collect_list(F.struct(*[c for c in board.columns if c not in ("ticker", "pull_date")]))).alias(
            "dashboard_rows"
        )
    )
    gex = (
        serving.top_gex_latest(exposure.strike_gex(mart.latest_facts))
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct("gex_rank", "strike", "expiry", "net_gex", "total_oi"))).alias("top_gex"))
    )
    flow = (
        serving.top_flow_latest(signals.flow_pressure(serving.latest_flow_contracts(mart.facts)))
        .groupBy("ticker")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "option_symbol", "strike", "expiry", "option_type", "oi_delta_1d", "flow_pressure_label"))
            ).alias("top_flow")
        )
    )
    assessment = serving.briefing_assessment(mart.trend, mart.mtm).drop("pull_date")
    events = ticker_events(latest, mart.tables.market_events)
    return (
        rows.join(assessment, "ticker", "left")
        .join(gex, "ticker", "left")
        .join(flow, "ticker", "left")
        .join(events, "ticker", "left")
    )
