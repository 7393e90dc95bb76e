"""Queries over contract facts and bars, with expected rows worked out by hand."""

import datetime as dt

import pytest

from chainmart.operators import exposure, indicators, outcomes, profiling, quality, serving, signals
from chainmart.operators.calendar import calendar_role_join, trading_calendar
from chainmart.plans.publish import publish_declared

FACTS = (
    "pull_date date, ticker string, expiry date, strike double, option_type string, option_symbol string, volume int, open_interest int, "
    "implied_vol double, delta double, gamma double, dte int, spot double, gex_contribution double, series_type string, pull_ts_utc timestamp_ntz"
)
BARS = "trade_date date, ticker string, open double, high double, low double, close double, volume long"


def june(n):
    return dt.date(2026, 6, n)


def fact(day, strike, side, oi, gex, iv=0.5, delta=0.5, gamma=0.01, spot=20.0, expiry=30, ticker="A", series="MONTHLY", symbol=None):
    name = symbol or f"{ticker}{expiry}{side}{strike}"
    return (june(day), ticker, june(expiry), float(strike), side, name, 10, oi, iv, delta, gamma, expiry - day, spot, float(gex), series, dt.datetime(2026, 6, day, 20))


ROWS = [
    fact(1, 20, "call", 100, 50.0), fact(1, 20, "put", 40, -20.0, iv=0.7, delta=-0.5), fact(1, 25, "call", 10, 90.0, delta=0.26, iv=0.4),
    fact(1, 15, "put", 30, -10.0, delta=-0.2, iv=0.8), fact(1, 20, "call", 5, 1.0, expiry=20), fact(2, 20, "call", 200, 10.0, spot=21.0),
    fact(2, 21, None, 7, -30.0, spot=21.0, gamma=None), fact(1, 50, "call", 3, 4.0, ticker="B", spot=2.0, series="LEAP"),
]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(ROWS, FACTS).cache()


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def expect(*rows):
    return sorted(rows, key=str)


def test_exposure_by_strike_day_and_expiry(facts):
    strikes = exposure.strike_gex(facts)
    got = {(r.ticker, r.pull_date.day, r.strike, r.expiry.day): (r.call_gex, r.put_gex, r.net_gex, r.total_oi, r.gex_rank) for r in strikes.collect()}
    assert got == {
        ("A", 1, 25.0, 30): (90.0, 0.0, 90.0, 10, 1), ("A", 1, 20.0, 30): (50.0, -20.0, 30.0, 140, 2), ("A", 1, 15.0, 30): (0.0, -10.0, -10.0, 30, 3),
        ("A", 1, 20.0, 20): (1.0, 0.0, 1.0, 5, 4), ("A", 2, 21.0, 30): (0.0, 0.0, -30.0, 7, 1), ("A", 2, 20.0, 30): (10.0, 0.0, 10.0, 200, 2),
        ("B", 1, 50.0, 30): (4.0, 0.0, 4.0, 3, 1),
    }
    assert found(exposure.daily_net_gex(strikes), "ticker", "pull_date", "net_gex", "top_gex_strike") == expect(("A", june(1), 111.0, 25.0), ("A", june(2), -20.0, 21.0), ("B", june(1), 4.0, 50.0))
    assert found(serving.top_gex_latest(strikes, k=1), "ticker", "pull_date", "strike", "net_gex") == expect(("A", june(2), 21.0, -30.0), ("B", june(1), 50.0, 4.0))
    by_expiry = exposure.gex_by_expiry_from_cells(exposure.strike_cells(facts.filter("ticker = 'A' and pull_date = date'2026-06-01'")))
    assert found(by_expiry, "expiry", "net_gex", "abs_gex_share") == expect((june(30), 110.0, 110 / 111), (june(20), 1.0, 1 / 111))


def test_latest_snapshot_and_open_interest(facts):
    snapshot = exposure.daily_snapshot(serving.latest_rows(facts))
    assert found(snapshot, "ticker", "pull_date", "spot", "net_gex", "pc_ratio", "top_oi_strike_1") == expect(("A", june(2), 21.0, -20.0, 0.0, 20.0), ("B", june(1), 2.0, 4.0, 0.0, 50.0))
    assert found(serving.top_oi_latest(facts), "ticker", "rank", "strike", "total_oi", "call_oi", "put_oi") == expect(("A", 1, 20.0, 200, 200, 0), ("A", 2, 21.0, 7, 0, 0), ("B", 1, 50.0, 3, 3, 0))
    assert found(profiling.oi_totals(facts), "ticker", "call_oi", "put_oi") == expect(("A", 315, 70), ("B", 3, 0))
    assert found(profiling.series_mix(facts), "ticker", "series_type", "row_count") == expect(("A", "MONTHLY", 7), ("B", "LEAP", 1))


def test_iv_at_the_money_and_skew(facts):
    # On day 1 both expiries have a call at the money; the nearer one has 19 days.
    assert found(signals.atm_iv(facts), "ticker", "pull_date", "expiry_bucket", "iv_atm", "atm_strike", "dte") == expect(("A", june(1), "NEAR", 0.5, 20.0, 19), ("A", june(2), "NEAR", 0.5, 20.0, 28))
    skew = outcomes.iv_skew(facts.filter("ticker = 'A' and pull_date = date'2026-06-01'"))
    assert found(skew, "expiry", "put_strike", "put_iv", "call_strike", "call_iv") == expect((june(30), 15.0, 0.8, 25.0, 0.4), (june(20), None, None, None, None))


def test_checks_of_facts(spark, facts):
    assert found(quality.spot_consistency_check(facts), "ticker") == []
    moved = facts.unionByName(spark.createDataFrame([fact(2, 30, "put", 1, 0.0, spot=22.0), fact(2, 20, "call", 1, 0.0, spot=21.0, symbol="other")], FACTS))
    assert found(quality.spot_consistency_check(moved), "ticker", "pull_date", "spot_count", "min_spot", "max_spot") == [("A", june(2), 2, 21.0, 22.0)]
    assert found(quality.fact_grain_duplicates(moved), "pull_date", "strike", "row_count", "option_symbols") == [(june(2), 20.0, 2, ["A30call20", "other"])]
    assert found(quality.facts_not_null_check(facts), "option_symbol", "null_columns") == [("A30None21", ["option_type"])]
    assert found(quality.greek_null_rate_check(facts), "ticker", "pull_date", "total", "null_gamma_rate", "null_iv_rate") == [("A", june(2), 2, 0.5, 0.0)]
    assert found(quality.chain_row_count_check(facts, lo=2, hi=4), "ticker", "pull_date", "row_count") == expect(("A", june(1), 5), ("B", june(1), 1))
    iv = spark.createDataFrame([(june(1), "A", "NEAR", 100.0), (june(1), "A", "MID", 100.5)], "pull_date date, ticker string, expiry_bucket string, iv_percentile_252d double")
    assert found(quality.range_check(facts, iv), "check_name", "ticker", "value") == expect(("spot", "B", 2.0), ("iv_percentile", "A", 100.5))
    labels = {"contract_facts": {"option_type": ("call",)}}
    assert found(quality.label_values_check({"contract_facts": facts}, labels), "value", "row_count", "accepted") == expect(("call", 5, True), ("put", 2, False), (None, 1, True))


def test_calendar_roles_and_missing_dates(spark, facts):
    holidays = spark.createDataFrame([(june(30), False, "Day off")], "holiday_date date, early_close boolean, holiday_name string")
    events = spark.createDataFrame([(june(1), "CPI")], "event_date date, event_type string")
    calendar = trading_calendar(holidays, events, june(1), june(30))
    row = calendar_role_join(facts.filter("ticker = 'B'"), calendar).first()
    assert (row.pull_dow, row.pull_is_trading_day, row.pull_has_cpi, row.expiry_dow, row.expiry_is_trading_day, row.expiry_is_holiday) == (0, True, True, 1, False, True)
    bars = spark.createDataFrame([(dt.date(2026, 7, 1), "A")], "trade_date date, ticker string")
    short = calendar.filter("date_key < date'2026-06-30'")
    assert found(quality.calendar_relationship_check(facts, bars, short), "source", "missing_date", "row_count") == expect(("contract_facts.expiry", june(30), 7), ("bar_facts.trade_date", dt.date(2026, 7, 1), 1))


def test_briefing_assessment_labels(spark):
    trend = spark.createDataFrame([(june(1), "A", "NEUTRAL", 9.0), (june(2), "A", "NEGATIVE_STABLE", 3.0), (june(1), "B", "POSITIVE_EXPANDING", 2.9), (june(1), "C", "NEUTRAL", None)], "pull_date date, ticker string, gex_regime string, max_pain_distance_pct double")
    marks = spark.createDataFrame([(june(1), "A", 1.0), (june(1), "B", 0.5), (june(1), "C", 0.0)], "pull_date date, ticker string, warrant_mark double")
    got = found(serving.briefing_assessment(trend, marks), "ticker", "pull_date", "dealer_stance", "max_pain_view", "has_mark")
    assert got == expect(("A", june(2), "amplifying", "diverging", False), ("B", june(1), "stabilizing", "converging", True), ("C", june(1), "neutral", None, False))


def test_symbol_profile_and_unparsed_rows(spark):
    rows = [(june(1), "ABC", s, oi, 0.1, 0.2, 0.0, dt.datetime(2026, 6, 1, h)) for s, oi, h in [("ABC260619C00020000", 5, 1), ("ABC260231C00020000", 7, 2), ("ABC260231C00020000", 7, 1), ("ABC1260619C00020000", None, 1)]]
    chain = spark.createDataFrame(rows, "pull_date date, ticker string, option_symbol string, open_interest int, bid double, ask double, gamma double, pull_ts_utc timestamp_ntz")
    assert found(profiling.symbol_parse_profile(chain), "symbol_length", "row_count", "null_expiry_count") == expect((18, 3, 2), (19, 1, 1), (None, 4, 3))
    assert found(profiling.unparsed_symbols(chain, k=3), "rank", "option_symbol", "open_interest") == [(1, "ABC260231C00020000", 7), (2, "ABC260231C00020000", 7), (3, "ABC1260619C00020000", None)]


def test_bar_checks_and_regime_changes(spark):
    rows = [(june(1), "A", 1.0, 12.0, 9.0, 10.0, 1), (june(2), "A", 1.0, 8.0, 9.0, 100.0, 1), (june(3), "A", 1.0, 12.0, 9.0, 10.0, 1), (june(4), "A", None, 12.0, 9.0, None, 1), (june(5), "A", 1.0, 12.0, 9.0, 50.0, 1)]
    bars = spark.createDataFrame(rows, BARS)
    got = found(quality.bar_plausibility_check(bars, bounds={"A": (10, 60)}), "check_name", "trade_date", "value", "compared_with")
    assert got == expect(("high_below_low", june(2), 8.0, 9.0), ("price_jump", june(2), 100.0, 10.0), ("price_jump", june(3), 10.0, 100.0), ("close_bounds", june(2), 100.0, 60.0))
    assert found(quality.bar_price_null_check(bars), "trade_date", "null_columns") == [(june(4), ["open", "close"])]
    regime = spark.createDataFrame([(june(d), "A", r, 1.0, 2.0) for d, r in [(1, "RANGING"), (2, "RANGING"), (4, "TRENDING")]], "trade_date date, ticker string, regime string, adx14 double, atr_percentile_60d double")
    assert found(indicators.regime_changes(regime), "trade_date", "prev_trade_date", "prev_regime", "regime") == [(june(4), june(2), "RANGING", "TRENDING")]


def test_returns_after_a_signal(spark):
    bars = spark.createDataFrame([(june(d), "A", None, None, None, c, 1) for d, c in [(1, 10.0), (2, 0.0), (3, 11.0), (4, 9.9)]], BARS)
    signal = spark.createDataFrame([("A", june(1), "UP"), ("A", june(2), "UP"), ("A", june(3), "UP")], "ticker string, date date, label string")
    row = outcomes.signal_backtest({"s": signal}, bars, horizons=[1, 5]).collect()
    assert len(row) == 1 and (row[0].observations, row[0].tickers, row[0].hit_rate) == (2, 1, 0.5)
    assert row[0].mean_return == pytest.approx(0.0) and row[0].median_return == pytest.approx(0.0)


def test_publishing_refuses_other_columns(spark, tmp_path):
    table = spark.createDataFrame([(1, "x")], "a int, b string")
    assert publish_declared(table, "t", str(tmp_path), "a int, b string").collect() == table.collect()
    for declared in ("b string, a int", "a bigint, b string", "a int"):
        with pytest.raises(ValueError):
            publish_declared(table, "t", str(tmp_path), declared)
