"""The mart's named queries. Each takes (spark, root) where ``root`` is the
folder of stored tables, runs the job over the whole tables and returns its
result as a DataFrame. Jobs that must persist a table write it under the
session's shared checkpoint folder and return the stored copy.

Parameters that the tables determine (an as-of date, a load time) are
derived from the data with a one-row aggregate rather than a wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.operators import calendar as cal
from chainmart.operators import contracts, exposure, indicators, outcomes, pricing, profiling, quality, serving, signals
from chainmart.plans.bars import BarsMart
from chainmart.operators.positions import position_marks
from chainmart.plans.options import OptionsMart, latest_date, quality_checks, scorecard
from chainmart.plans.publish import publish_marts
from chainmart.sources.bars import bars_normalize as normalize_bars
from chainmart.sources.chain import chain_flatten as flatten_docs
from chainmart.sources.loads import insert_new_into, upsert_into
from chainmart.sources.schemas import BAR_HISTORY, CHAIN_QUOTES
from chainmart.sources.sinks import publish_table, read_back
from chainmart.sources.tables import TableSet
from chainmart.sources.workspace import work_dir

CHAIN_KEY = ["pull_date", "option_symbol"]
BAR_KEY = ["trade_date", "ticker"]
ALL_GREEKS = ("delta", "gamma", "theta", "vega")
RAW_CHAIN_COLUMNS = CHAIN_QUOTES.fieldNames() + ["expiry", "option_type", "strike"]


# ---------------------------------------------------------------- options


def contract_facts(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily contract facts, written partitioned by pull_date."""
    return OptionsMart(spark, root, store_facts=True, dated_facts=True).facts


def option_symbol_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every raw chain row with its symbol decoded."""
    return contracts.option_symbol_decode(TableSet(spark, root).chain_quotes)


def fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that do not become facts, with the first reason, written to a quarantine table."""
    rejects = contracts.fact_rejects(TableSet(spark, root).chain_quotes)
    return publish_table(rejects, f"{work_dir(spark, 'quarantine')}/fact_rejects")


def strike_gex(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).strike_gex


def gex_by_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker-day and expiry: call, put and net GEX and each expiry's share of the day's |GEX|."""
    return exposure.gex_by_expiry_from_cells(OptionsMart(spark, root).cells)


def daily_net_gex(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).daily_net_gex


def pain_curve(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).pain_curve


def max_pain_by_expiry(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).max_pain_by_expiry


def max_pain_textbook(spark: SparkSession, root: str) -> DataFrame:
    return exposure.max_pain_textbook_from_cells(OptionsMart(spark, root).cells)


def max_pain_nearest(spark: SparkSession, root: str) -> DataFrame:
    return exposure.max_pain_nearest(OptionsMart(spark, root).max_pain_by_expiry)


def put_call_ratio(spark: SparkSession, root: str) -> DataFrame:
    return exposure.put_call_ratio_from_cells(OptionsMart(spark, root).cells)


def top_oi_strikes(spark: SparkSession, root: str) -> DataFrame:
    return exposure.top_oi_strikes_from_cells(OptionsMart(spark, root).cells)


def daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per ticker-day, written as the snapshot table."""
    return OptionsMart(spark, root, store_facts=True).snapshot


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot of each ticker's latest day, from that day's facts alone."""
    return exposure.daily_snapshot(OptionsMart(spark, root, store_facts=True).latest_facts)


def gex_trend(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root, store_facts=True).trend


def gex_flip_alerts(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root, store_facts=True).alerts


def atm_iv(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).atm_iv


def iv_percentile(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).iv


def iv_percentile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Trailing ATM IV percentile from a per-window quantile sketch."""
    return signals.iv_percentile_approx(OptionsMart(spark, root).atm_iv)


def flow_pressure(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).flow


def flow_summary(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).flow_summary


def position_monitor(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root, store_facts=True).monitor


def position_mtm(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root).mtm


def position_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root, store_facts=True).lifecycle


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    return OptionsMart(spark, root, store_facts=True).dashboard


def briefing_assessment(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root, store_facts=True)
    return serving.briefing_assessment(m.trend, m.mtm)


def top_gex_latest(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_gex_latest(exposure.strike_gex(OptionsMart(spark, root).latest_facts))


def top_flow_latest(spark: SparkSession, root: str) -> DataFrame:
    facts = serving.latest_flow_contracts(OptionsMart(spark, root, store_facts=True).facts)
    return serving.top_flow_latest(signals.flow_pressure(facts))


def top_oi_latest(spark: SparkSession, root: str) -> DataFrame:
    return serving.top_oi_latest(OptionsMart(spark, root).facts)


def daily_briefing(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker on its latest day: the dashboard rows, top exposure cells,
    top flow, the next two weeks' events and the assessment."""
    from chainmart.plans.briefing import daily_briefing as build

    return build(OptionsMart(spark, root, store_facts=True))


def series_mix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.series_mix(OptionsMart(spark, root).facts)


def oi_totals(spark: SparkSession, root: str) -> DataFrame:
    return profiling.oi_totals(OptionsMart(spark, root).facts)


def symbol_parse_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.symbol_parse_profile(TableSet(spark, root).chain_quotes)


def unparsed_symbols(spark: SparkSession, root: str) -> DataFrame:
    return profiling.unparsed_symbols(TableSet(spark, root).chain_quotes)


def contract_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.contract_count_approx(TableSet(spark, root).chain_quotes)


# ---------------------------------------------------------------- calendar


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The trading calendar over the default range, written as a table."""
    t = TableSet(spark, root)
    return publish_table(cal.trading_calendar(t.holidays, t.market_events), f"{work_dir(spark, 'calendar')}/trading_calendar")


def calendar_role_join(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root)
    return cal.calendar_role_join(m.facts, m.calendar)


def upcoming_events(spark: SparkSession, root: str) -> DataFrame:
    """Events in the two weeks from the latest chain pull date."""
    t = TableSet(spark, root)
    return cal.upcoming_events(t.market_events, latest_date(t.chain_quotes, "pull_date"))


def missing_pull_days(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return cal.missing_pull_days(t.chain_quotes, cal.trading_calendar(t.holidays, t.market_events))


# ---------------------------------------------------------------- bars


def bar_facts(spark: SparkSession, root: str) -> DataFrame:
    return BarsMart(spark, root).facts


def directional_index(spark: SparkSession, root: str) -> DataFrame:
    return indicators.directional_index(BarsMart(spark, root).facts).select(
        "trade_date", "ticker", "plus_dm", "minus_dm", "plus_di", "minus_di", "dx"
    )


def adx(spark: SparkSession, root: str) -> DataFrame:
    di = indicators.directional_index(BarsMart(spark, root).facts)
    return indicators.adx(di).select("trade_date", "ticker", "dx", "adx14")


def atr_percentile(spark: SparkSession, root: str) -> DataFrame:
    return indicators.atr_percentile(BarsMart(spark, root).facts).select(
        "trade_date", "ticker", "atr14", "atr_percentile_60d"
    )


def atr_percentile_approx(spark: SparkSession, root: str) -> DataFrame:
    return indicators.atr_percentile_approx(BarsMart(spark, root).facts)


def atr_percentile_trailing(spark: SparkSession, root: str) -> DataFrame:
    return indicators.atr_percentile_trailing(BarsMart(spark, root).facts)


def market_regime(spark: SparkSession, root: str) -> DataFrame:
    return BarsMart(spark, root).regime


def bar_regime_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an instrument's bar regime label changes."""
    return indicators.regime_changes(BarsMart(spark, root).regime)


def wilder_atr(spark: SparkSession, root: str) -> DataFrame:
    return indicators.wilder_atr(TableSet(spark, root).bar_history)


def wilder_adx(spark: SparkSession, root: str) -> DataFrame:
    return indicators.wilder_adx(TableSet(spark, root).bar_history)


# ---------------------------------------------------------------- loads


def chain_flatten(spark: SparkSession, root: str) -> DataFrame:
    return flatten_docs(TableSet(spark, root).chain_docs)


def _feed_load_time(feed: DataFrame) -> dt.datetime:
    """Load time of a bar fetch: the end of its latest bar's day."""
    last = latest_date(feed, "Date")
    return dt.datetime(last.year, last.month, last.day) + dt.timedelta(days=1)


def bars_normalize(spark: SparkSession, root: str) -> DataFrame:
    feed = TableSet(spark, root).bar_feed
    return normalize_bars(feed, _feed_load_time(feed))


def _stored_copy(df: DataFrame, path: str, partition_by=()) -> str:
    publish_table(df, path, partition_by=partition_by)
    return path


def stored_raw_chain(spark: SparkSession, t: TableSet, out: str) -> str:
    """A stored, decoded raw chain table (partitioned by pull_date) seeded from ``t``."""
    return _stored_copy(contracts.occ_decode(t.chain_quotes), f"{out}/raw_chain", ["pull_date"])


def chain_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land chain_docs into the stored raw chain by high-water upsert."""
    t = TableSet(spark, root)
    out = work_dir(spark, "chain_ingest")
    path = stored_raw_chain(spark, t, out)
    batch = contracts.occ_decode(flatten_docs(t.chain_docs))
    stored = upsert_into(spark, path, batch, CHAIN_KEY, "pull_date", f"{out}/state", marks_path=f"{out}/raw_chain_marks")
    return stored.select(*RAW_CHAIN_COLUMNS)


def chain_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    from chainmart.streaming.chain import run_chain_ingest_stream

    t = TableSet(spark, root)
    return run_chain_ingest_stream(spark, t.path("chain_docs"), t.chain_quotes, work_dir(spark, "chain_stream"))


def _stored_bars(spark: SparkSession, t: TableSet, out: str) -> str:
    return _stored_copy(t.bar_history, f"{out}/bar_history")


def bars_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Insert fetched bars whose (trade_date, ticker) is not stored yet."""
    t = TableSet(spark, root)
    out = work_dir(spark, "bars_ingest")
    path = _stored_bars(spark, t, out)
    batch = normalize_bars(t.bar_feed, _feed_load_time(t.bar_feed))
    return insert_new_into(spark, path, batch, BAR_KEY).select(*BAR_HISTORY.fieldNames())


def bars_upsert(spark: SparkSession, root: str) -> DataFrame:
    """High-water upsert of fetched bars into stored bars. The bar store is
    small per day, so it is partitioned by month; a load rewrites only the
    months holding touched dates."""
    t = TableSet(spark, root)
    out = work_dir(spark, "bars_upsert")
    month = F.trunc("trade_date", "month")
    path = _stored_copy(t.bar_history.withColumn("trade_month", month), f"{out}/bar_history", ["trade_month"])
    batch = normalize_bars(t.bar_feed, _feed_load_time(t.bar_feed)).withColumn("trade_month", month)
    stored = upsert_into(spark, path, batch, BAR_KEY, "trade_date", f"{out}/state", partition_col="trade_month")
    return stored.select(*BAR_HISTORY.fieldNames())


def bars_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    from chainmart.streaming.bars import run_bars_ingest_stream

    t = TableSet(spark, root)
    return run_bars_ingest_stream(
        spark, t.path("bar_feed"), t.bar_history, work_dir(spark, "bars_stream"), _feed_load_time(t.bar_feed)
    )


def bars_regime_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load fetched bars into history, rebuild bar facts and the regime."""
    t = TableSet(spark, root)
    out = work_dir(spark, "bars_refresh")
    path = _stored_bars(spark, t, out)
    batch = normalize_bars(t.bar_feed, _feed_load_time(t.bar_feed))
    stored = insert_new_into(spark, path, batch, BAR_KEY)
    return BarsMart(spark, root, out_dir=out, bars=stored).regime


def options_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily options refresh: land documents, rebuild facts and every
    summary, write the dashboard and the quality scorecard; returns the
    dashboard."""
    t = TableSet(spark, root)
    out = work_dir(spark, "options_refresh")
    path = stored_raw_chain(spark, t, out)
    batch = contracts.occ_decode(flatten_docs(t.chain_docs))
    raw = upsert_into(
        spark, path, batch, CHAIN_KEY, "pull_date", f"{out}/state", marks_path=f"{out}/raw_chain_marks"
    ).select(*CHAIN_QUOTES.fieldNames())
    mart = OptionsMart(spark, root, out_dir=out, chain=raw, store_facts=True, dated_facts=True)
    board = mart.publish_all()
    bars = BarsMart(spark, root, out_dir=out)
    as_of = _as_of_load(raw, t.bar_history)
    publish_table(scorecard(quality_checks(mart, bars.facts, as_of)), f"{out}/quality_scorecard")
    return board


def unusual_flow_stream(spark: SparkSession, root: str) -> DataFrame:
    from chainmart.streaming.flow import run_unusual_flow_stream

    t = TableSet(spark, root)
    return run_unusual_flow_stream(spark, t.path("chain_quotes"), t.positions, work_dir(spark, "flow_stream"))


# ---------------------------------------------------------------- quality


def _as_of_load(chain: DataFrame, bars: DataFrame) -> dt.datetime:
    """The latest load time across the raw chain and stored bars."""
    return max(x for x in (latest_date(chain, "pull_ts_utc"), latest_date(bars, "pull_ts_utc")) if x is not None)


def facts_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.facts_not_null_check(OptionsMart(spark, root).facts)


def bar_price_null_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_price_null_check(BarsMart(spark, root).facts)


def chain_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.chain_duplicate_keys(TableSet(spark, root).chain_quotes)


def bar_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_duplicate_keys(TableSet(spark, root).bar_history)


def calendar_relationship_check(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root, store_facts=True)
    return quality.calendar_relationship_check(m.facts, BarsMart(spark, root, out_dir=m.out).facts, m.calendar)


def range_check(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root, store_facts=True)
    return quality.range_check(m.facts, m.iv)


def chain_row_count_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.chain_row_count_check(TableSet(spark, root).chain_quotes)


def greek_null_rate_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.greek_null_rate_check(OptionsMart(spark, root).facts)


def spot_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.spot_consistency_check(OptionsMart(spark, root).facts)


def quote_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that are crossed, below intrinsic value or out of order by strike."""
    return quality.quote_consistency_check(OptionsMart(spark, root).facts)


def gex_zscore_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.gex_zscore_check(OptionsMart(spark, root).daily_net_gex)


def holiday_seed_check(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return quality.holiday_seed_check(t.holidays, t.market_events)


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Freshness graded at the latest load time found in the tables."""
    t = TableSet(spark, root)
    return quality.freshness_check(t.chain_quotes, t.bar_history, _as_of_load(t.chain_quotes, t.bar_history))


def reconcile_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root, store_facts=True)
    t = m.tables
    return quality.reconcile_metrics(m.snapshot, BarsMart(spark, root, out_dir=m.out).facts, t.external_metrics, t.recon_rules)


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One status per control class, written as the scorecard table."""
    m = OptionsMart(spark, root, store_facts=True)
    checks = quality_checks(m, BarsMart(spark, root, out_dir=m.out).facts, _as_of_load(m.tables.chain_quotes, m.tables.bar_history))
    return publish_table(scorecard(checks), f"{m.out}/quality_scorecard")


def fact_grain_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_grain_duplicates(OptionsMart(spark, root).facts)


def bar_plausibility_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_plausibility_check(BarsMart(spark, root).facts)


def label_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label value of the published tables, with those not accepted marked."""
    m = OptionsMart(spark, root, store_facts=True)
    tables = {
        "contract_facts": m.facts, "gex_trend": m.trend, "gex_flip_alerts": m.alerts, "flow_pressure": m.flow,
        "iv_percentile": m.iv, "flow_summary": m.flow_summary, "market_regime": BarsMart(spark, root, out_dir=m.out).regime,
    }
    return quality.label_values_check(tables)


# ---------------------------------------------------------------- outcomes


def mart_publish(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish both marts; returns what was stored."""
    return publish_marts(spark, root)


def iv_skew(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.iv_skew(OptionsMart(spark, root).facts)


def iv_vs_realized(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.iv_vs_realized(OptionsMart(spark, root).atm_iv, BarsMart(spark, root).facts)


def max_pain_outcome(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root, store_facts=True)
    return outcomes.max_pain_outcome(m.max_pain_by_expiry, m.snapshot, BarsMart(spark, root, out_dir=m.out).facts)


def position_pnl_attribution(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root)
    return outcomes.position_pnl_attribution(position_marks(m.facts, m.tables.positions, ALL_GREEKS))


def position_risk(spark: SparkSession, root: str) -> DataFrame:
    m = OptionsMart(spark, root)
    return outcomes.position_risk(position_marks(m.facts, m.tables.positions, ALL_GREEKS), BarsMart(spark, root).facts)


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forward returns after each label of the published signals."""
    m = OptionsMart(spark, root, store_facts=True)
    bars = BarsMart(spark, root, out_dir=m.out).facts
    sources = {
        "gex_regime": m.trend, "alert_type": m.alerts, "flow_signal": m.flow_summary,
        "iv_regime": m.iv.filter(F.col("expiry_bucket") == "NEAR"),
    }
    signals = {name: rows.select("ticker", F.col("pull_date").alias("date"), F.col(name).alias("label")) for name, rows in sources.items()}
    signals["regime"] = outcomes.causal_regime(bars).select("ticker", F.col("trade_date").alias("date"), F.col("regime").alias("label"))
    return outcomes.signal_backtest(signals, bars)


def snapshot_restatements(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return outcomes.snapshot_restatements(t.chain_quotes, t.positions)


def bar_feed_revisions(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.bar_feed_revisions(bars_normalize(spark, root), indicators.latest_bars(TableSet(spark, root).bar_history))


def gamma_flip_level(spark: SparkSession, root: str) -> DataFrame:
    """The price at which each ticker-day's total gamma exposure would change sign."""
    return pricing.gamma_flip_level(OptionsMart(spark, root).facts)


def greeks_repair(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose feed left out volatility, delta or gamma, filled in from the option model."""
    return pricing.greeks_repair(OptionsMart(spark, root).facts)


def event_study(spark: SparkSession, root: str) -> DataFrame:
    """Prices and volatility in the days around each kind of market event."""
    m = OptionsMart(spark, root)
    return outcomes.event_study(m.tables.market_events, BarsMart(spark, root).facts, m.atm_iv)
