"""Hand-worked cases for the mart's rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from chainmart.operators import calendar as cal
from chainmart.operators import contracts, exposure, indicators, positions, quality, signals
from chainmart.sources import loads

D = dt.date


def test_symbol_decoding_fails_each_part_alone(spark):
    rows = [
        ("ABC", "ABC260619C00020500"),
        ("ABC", "ABC1260619C00020500"),
        ("ABC", "ABC260230P00020000"),
        ("ABC", "ABC260619X00020000"),
        ("ABC", "ABC260619c00020000"),
        ("ABCD", "ABCD260619P00007250"),
    ]
    df = spark.createDataFrame(rows, "ticker string, option_symbol string").withColumn("pull_date", F.lit(D(2026, 1, 2)))
    got = {r.option_symbol: (r.expiry, r.option_type, r.strike) for r in contracts.option_symbol_decode(df).collect()}
    assert got["ABC260619C00020500"] == (D(2026, 6, 19), "call", 20.5)
    assert got["ABC1260619C00020500"] == (None, None, None)
    assert got["ABC260230P00020000"] == (None, "put", 20.0)
    assert got["ABC260619X00020000"] == (D(2026, 6, 19), None, 20.0)
    assert got["ABC260619c00020000"] == (D(2026, 6, 19), None, 20.0)
    assert got["ABCD260619P00007250"] == (D(2026, 6, 19), "put", 7.25)


def _chain(spark, rows):
    """Raw chain rows from (pull_date, symbol, oi, gamma, spot[, ts]) tuples."""
    from chainmart.sources.schemas import CHAIN_QUOTES

    out = []
    for r in rows:
        pull, sym, oi, gamma, spot = r[:5]
        ts = r[5] if len(r) > 5 else dt.datetime(pull.year, pull.month, pull.day, 21)
        base = {f.name: None for f in CHAIN_QUOTES.fields}
        base.update(
            pull_date=pull, ticker=sym[:3], provider="p", pull_ts_utc=ts, option_symbol=sym,
            open_interest=oi, gamma=gamma, underlying_close=spot, iv=0.5, volume=None, bid=1.0, ask=1.5,
        )
        out.append(base)
    return spark.createDataFrame(out, CHAIN_QUOTES)


def test_dollar_gamma_and_series_labels(spark):
    pull = D(2026, 1, 2)

    def sym(days, side="C"):
        return f"ABC{(pull + dt.timedelta(days=days)):%y%m%d}{side}00030000"

    chain = _chain(
        spark,
        [
            (pull, sym(7), 200, 0.0625, 24.0),
            (pull, sym(8), 200, 0.0625, 24.0),
            (pull, sym(8, "P"), 200, 0.0625, 24.0),
            (pull, sym(9), 200, None, 24.0),
            (pull, sym(365), 200, 0.0625, 24.0),
            (pull, sym(366), 200, 0.0625, 24.0),
        ],
    )
    pos = spark.createDataFrame([], "position_id string, ticker string, warrant_strike double, warrant_expiry date, warrant_qty int, share_qty int")
    facts = {(r.dte, r.option_type): r for r in contracts.contract_facts(chain, pos).collect()}
    assert (7, "call") not in facts
    assert facts[(8, "call")].gex_contribution == pytest.approx(7200.0)
    assert facts[(8, "put")].gex_contribution == pytest.approx(-7200.0)
    assert facts[(9, "call")].gex_contribution == 0.0
    assert facts[(8, "call")].volume == 0
    assert facts[(365, "call")].series_type == "MONTHLY"
    assert facts[(366, "call")].series_type == "LEAP"
    held = spark.createDataFrame([("p1", "ABC", 30.0, pull + dt.timedelta(days=366), 1, 0)], pos.schema)
    labelled = {r.dte: r.series_type for r in contracts.contract_facts(chain, held).collect()}
    assert labelled[366] == "WARRANT"


def _facts(spark, rows):
    """Minimal fact rows: (strike, side, oi)."""
    return spark.createDataFrame(
        [
            Row(pull_date=D(2026, 1, 5), ticker="ABC", expiry=D(2026, 2, 20), strike=k, option_type=side,
                open_interest=oi, gex_contribution=0.0, implied_vol=0.5, dte=46, series_type="MONTHLY",
                pull_ts_utc=dt.datetime(2026, 1, 5, 21), spot=22.0)
            for k, side, oi in rows
        ]
    )


def test_max_pain_weighted_and_textbook(spark):
    facts = _facts(spark, [(10.0, "call", 10), (20.0, "call", 5), (20.0, "put", 6), (30.0, "put", 10)])
    cells = exposure.strike_cells(facts)
    curve = {r.strike: r.pain for r in exposure.pain_curve_from_cells(cells).collect()}
    assert curve == {10.0: 26000.0, 20.0: 40000.0, 30.0: 25000.0}
    weighted = exposure.max_pain_by_expiry(exposure.pain_curve_from_cells(cells)).first()
    assert weighted.max_pain_strike == 30.0
    textbook = exposure.max_pain_textbook_from_cells(cells).first()
    assert (textbook.max_pain_strike, textbook.min_pain) == (20.0, 20000.0)
    pcr = exposure.put_call_ratio_from_cells(cells).first()
    assert pcr.pc_ratio == pytest.approx(16 / 15)
    top = exposure.top_oi_strikes_from_cells(cells).first()
    assert (top.top_oi_strike_1, top.top_oi_strike_2, top.top_oi_strike_3) == (20.0, 10.0, 30.0)


def test_pain_running_sums_equal_pairwise_sums(spark):
    import random

    rng = random.Random(7)
    rows = [(float(rng.choice(range(5, 60, 5))) + rng.choice([0, 0.5, 0.37]), rng.choice(["call", "put", None]), rng.randint(1, 900))
            for _ in range(60)]
    facts = _facts(spark, rows)
    got = {r.strike: r.pain for r in exposure.pain_curve_from_cells(exposure.strike_cells(facts)).collect()}
    strikes = sorted({k for k, _, _ in rows})
    for big_k in strikes:
        raw = sum((big_k - k) * oi for k, s, oi in rows if s == "call" and k < big_k)
        raw += sum((k - big_k) * oi for k, s, oi in rows if s == "put" and k > big_k)
        n = sum(1 for k, _, _ in rows if k == big_k)
        assert got[big_k] == pytest.approx(100 * n * raw, rel=1e-12)


def _snapshot(spark, values, start=D(2026, 3, 2)):
    days = [start + dt.timedelta(days=i) for i in range(len(values))]
    return spark.createDataFrame(
        [Row(pull_date=d, ticker="ABC", spot=20.0, net_gex=float(v), max_pain_strike=20.0, pc_ratio=1.0) for d, v in zip(days, values) if v is not None]
    )


def test_trend_window_is_six_calendar_dates_and_alerts(spark):
    # Monday 2026-03-02 to Friday, then the next Monday.
    snap = _snapshot(spark, [10, 20, 5, -5, -15, None, None, -1])
    trend = signals.gex_trend(snap).orderBy("pull_date").collect()
    assert [r.trailing_days for r in trend] == [1, 2, 3, 4, 5, 4]
    assert trend[-1].net_gex_avg_5d == pytest.approx(-4.0)
    alerts = [r.alert_type for r in signals.gex_flip_alerts(signals.gex_trend(snap)).orderBy("pull_date").collect()]
    assert alerts == ["REGIME_CHANGE", "REGIME_CHANGE", "GEX_FLIP_NEGATIVE", "NEGATIVE_GEX_WORSENING", "REGIME_CHANGE"]


def test_zero_gex_is_neutral_and_never_a_flip(spark):
    snap = _snapshot(spark, [-5, 0, 5])
    trend = signals.gex_trend(snap).orderBy("pull_date").collect()
    assert [r.gex_regime for r in trend] == ["NEGATIVE_STABLE", "NEUTRAL", "POSITIVE_EXPANDING"]
    alerts = [r.alert_type for r in signals.gex_flip_alerts(signals.gex_trend(snap)).orderBy("pull_date").collect()]
    assert alerts == ["REGIME_CHANGE", "REGIME_CHANGE"]


def test_iv_percentile_counts_lower_values(spark):
    atm = spark.createDataFrame(
        [Row(pull_date=D(2026, 1, 5) + dt.timedelta(days=i), ticker="ABC", expiry_bucket="NEAR", spot=20.0, iv_atm=v, atm_strike=20.0, dte=30)
         for i, v in enumerate([0.5, 0.25, 0.375, 0.375])]
    )
    got = [r.iv_percentile_252d for r in signals.iv_percentile(atm, min_obs=3).orderBy("pull_date").collect()]
    assert got == [None, None, 50.0, 33.33]


def test_flow_labels(spark):
    rows = [(1000, 0), (1100, 550), (1200, 0), (1200, 10), (1250, 10)]
    facts = spark.createDataFrame(
        [Row(pull_date=D(2026, 1, 5) + dt.timedelta(days=i), ticker="ABC", expiry=D(2026, 6, 19), strike=20.0, option_type="call",
             option_symbol="ABC260619C00020000", spot=20.0, dte=100, series_type="MONTHLY", volume=v, open_interest=oi,
             delta=0.5, gamma=None)
         for i, (oi, v) in enumerate(rows)],
        "pull_date date, ticker string, expiry date, strike double, option_type string, option_symbol string, spot double, "
        "dte int, series_type string, volume int, open_interest int, delta double, gamma double",
    )
    got = [r.flow_pressure_label for r in signals.flow_pressure(facts).orderBy("pull_date").collect()]
    assert got == ["UNUSUAL_FLOW", "POSITION_BUILD", "TRADING_CHURN", "NORMAL"]


def test_position_monitor_mark_and_lifecycle(spark):
    days = [D(2026, 1, 5) + dt.timedelta(days=i) for i in range(4)]
    spots = [28.0, 32.0, 34.0, 30.0]
    marks = [2.0, 2.5, None, 3.0]
    pos = spark.createDataFrame([("p1", "ABC", 32.0, D(2026, 6, 19), 100, 0)],
                                "position_id string, ticker string, warrant_strike double, warrant_expiry date, warrant_qty int, share_qty int")
    snap = spark.createDataFrame([Row(pull_date=d, ticker="ABC", spot=s) for d, s in zip(days, spots)])
    iv = spark.createDataFrame([], "pull_date date, ticker string, expiry_bucket string, iv_atm double, iv_percentile_252d double, iv_regime string, history_days bigint")
    monitor = positions.position_monitor(pos, snap, iv)
    assert [r.moneyness for r in monitor.orderBy("pull_date").collect()] == ["OTM", "ITM", "ITM", "NEAR_MONEY"]
    facts = spark.createDataFrame(
        [Row(pull_date=d, ticker="ABC", strike=32.0, expiry=D(2026, 6, 19), option_type="call", spot=s, dte=100,
             mid_price=m, theo=None, last_trade_price=None, implied_vol=0.5, delta=0.5, theta=-0.01, vega=0.1)
         for d, s, m in zip(days, spots, marks)],
        "pull_date date, ticker string, strike double, expiry date, option_type string, spot double, dte int, mid_price double, "
        "theo double, last_trade_price double, implied_vol double, delta double, theta double, vega double",
    )
    pnl = [r.daily_unrealized_pnl for r in positions.position_mtm(facts, pos).orderBy("pull_date").collect()]
    assert pnl == [200.0, 50.0, None, 300.0]
    life = positions.position_lifecycle(monitor).first()
    assert (life.first_atm_date, life.first_itm_date) == (days[1], days[2])
    assert life.range_position_pct == 33.3
    assert (life.peak_spot, life.trough_spot, life.total_observations) == (34.0, 28.0, 4)


def test_bar_indicators_with_period_two(spark):
    bars = spark.createDataFrame(
        [Row(trade_date=D(2026, 1, 5) + dt.timedelta(days=i), ticker="X", provider="p", source_symbol="X", open=c, high=h, low=lo,
             close=c, volume=1, pull_ts_utc=dt.datetime(2026, 1, 20))
         for i, (h, lo, c) in enumerate([(10.0, 8.0, 9.0), (12.0, 9.0, 11.0), (15.0, 13.0, 14.0), (14.0, 10.0, 11.0)])]
    )
    facts = indicators.bar_facts(bars, period=2).orderBy("trade_date").collect()
    assert [r.tr for r in facts] == [2.0, 3.0, 4.0, 4.0]
    assert [r.atr14 for r in facts] == [None, 2.5, 3.5, 4.0]
    regime = indicators.market_regime(indicators.bar_facts(bars, period=2), period=2).orderBy("trade_date").collect()
    assert [r.adx14 for r in regime] == [0.0, 50.0, 50.0]
    assert [r.atr_percentile_60d for r in regime] == [0.0, 50.0, 100.0]
    assert [r.regime for r in regime] == ["LOW_VOL_RANGE", "TRENDING", "STRONG_TREND"]


def test_high_water_upsert_and_insert_new_only(spark):
    schema = "pull_date date, ticker string, option_symbol string, v int, pull_ts_utc timestamp_ntz"
    ts = dt.datetime(2026, 1, 10)
    target = spark.createDataFrame([(D(2026, 1, 1), "A", "s", 1, ts), (D(2026, 1, 3), "A", "s", 2, ts)], schema)
    batch = spark.createDataFrame([(D(2026, 1, 2), "A", "s", 5, ts), (D(2026, 1, 3), "A", "s", 9, ts), (D(2026, 1, 4), "A", "s", 7, ts)], schema)
    keys = ["pull_date", "option_symbol"]
    up = {r.pull_date.day: r.v for r in loads.incremental_upsert(target, batch, keys, "pull_date").collect()}
    assert up == {1: 1, 3: 9, 4: 7}
    new = loads.insert_new_only(target, batch, keys)
    merged = {r.pull_date.day: r.v for r in target.unionByName(new).collect()}
    assert merged == {1: 1, 2: 5, 3: 2, 4: 7}


@pytest.mark.parametrize("last,flagged", [(14.0, True), (13.0, False)])
def test_zscore_check(spark, last, flagged):
    days = [D(2026, 3, 2) + dt.timedelta(days=i) for i in range(4)]
    gex = spark.createDataFrame([Row(pull_date=d, ticker="ABC", net_gex=v) for d, v in zip(days, [9.0, 10.0, 11.0, last])])
    out = quality.gex_zscore_check(gex).collect()
    assert bool(out) == flagged
    if flagged:
        assert out[0].z_score == pytest.approx(4.0)


def test_calendar_flags(spark):
    hol = spark.createDataFrame([(D(2025, 11, 27), "X", "Thanks", False), (D(2025, 11, 28), "X", "Short", True)],
                                "holiday_date date, exchange string, holiday_name string, early_close boolean")
    ev = spark.createDataFrame([(1, D(2025, 11, 28), "FOMC", "m", None, "s", None), (2, D(2025, 11, 28), "cpi", "m", None, "s", None)],
                               "event_id bigint, event_date date, event_type string, event_name string, impact string, source string, ticker string")
    c = {r.date_key: r for r in cal.trading_calendar(hol, ev, "2025-01-01", "2027-12-31").collect()}
    assert len(c) == 1095
    assert not c[D(2025, 11, 27)].is_trading_day and c[D(2025, 11, 27)].is_holiday
    assert c[D(2025, 11, 28)].is_trading_day and c[D(2025, 11, 28)].is_holiday and c[D(2025, 11, 28)].is_early_close
    assert c[D(2025, 11, 28)].has_fomc and not c[D(2025, 11, 28)].has_cpi
    assert (c[D(2027, 1, 1)].week_of_year, c[D(2027, 1, 1)].year, c[D(2027, 1, 1)].dow) == (53, 2027, 4)


def test_seed_csv_load(spark, tmp_path):
    from chainmart.sources.schemas import HOLIDAYS
    from chainmart.sources.seeds import seed_load

    # Made-up holiday rows for the test.
    (tmp_path / "h.csv").write_text(
        "holiday_date,exchange,holiday_name,early_close\n2026-01-01,X,New Year,false\n2026-11-27,X,,true\n"
    )
    rows = seed_load(spark, str(tmp_path / "h.csv"), HOLIDAYS).orderBy("holiday_date").collect()
    assert [(r.holiday_date, r.holiday_name, r.early_close) for r in rows] == [
        (D(2026, 1, 1), "New Year", False), (D(2026, 11, 27), None, True)]


def test_generic_checks_find_planted_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", 5.0), (1, "b", 600.0), (2, None, None), (3, "zz", 4.0)], "k int, kind string, spot double"
    )
    assert [r.k for r in quality.check_unique(df, ["k"]).collect()] == [1]
    assert {r.kind for r in quality.check_accepted_values(df, "kind", ["a", "b"]).collect()} == {"zz"}
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert [r.k for r in quality.check_relationship(df, "k", parent, "id").collect()] == [3]
    assert sorted(r.spot for r in quality.check_range(df, "spot", 5, 500).collect()) == [4.0, 600.0]


def test_series_classify_and_event_flags(spark):
    facts = spark.createDataFrame([("A", D(2027, 1, 15), 400), ("A", D(2026, 3, 20), 400), ("B", D(2026, 3, 20), 20)],
                                  "ticker string, expiry date, dte int")
    held = spark.createDataFrame([("p", "A", 30.0, D(2027, 1, 15), 1, 0)],
                                 "position_id string, ticker string, warrant_strike double, warrant_expiry date, warrant_qty int, share_qty int")
    got = {(r.ticker, r.expiry): r.series_type for r in contracts.series_classify(facts, held).collect()}
    assert got == {("A", D(2027, 1, 15)): "WARRANT", ("A", D(2026, 3, 20)): "LEAP", ("B", D(2026, 3, 20)): "MONTHLY"}
    spine = spark.createDataFrame([(D(2026, 1, 5),), (D(2026, 1, 6),)], "date_key date")
    ev = spark.createDataFrame([(1, D(2026, 1, 5), " NFP"), (2, D(2026, 1, 5), "NFP")], "event_id bigint, event_date date, event_type string")
    flags = {r.date_key: (r.has_nfp, r.has_cpi) for r in cal.calendar_event_flags(spine, ev).collect()}
    assert flags == {D(2026, 1, 5): (True, False), D(2026, 1, 6): (False, False)}


def test_null_rate_and_every_day_zscore(spark):
    df = spark.createDataFrame([("d1", None, 1.0), ("d1", 1.0, 1.0), ("d2", 1.0, 1.0)], "day string, a double, b double")
    got = quality.check_null_rate(df, ["day"], ["a", "b"], max_rate=0.4).collect()
    assert [(r.day, r.null_a_rate, r.null_b_rate) for r in got] == [("d1", 0.5, 0.0)]
    days = [D(2026, 3, 2) + dt.timedelta(days=i) for i in range(5)]
    gex = spark.createDataFrame([Row(pull_date=d, ticker="ABC", net_gex=v) for d, v in zip(days, [9.0, 10.0, 11.0, 14.0, 10.0])])
    every = quality.gex_zscore_check(gex, latest_only=False).collect()
    assert [(r.pull_date, r.z_score) for r in every] == [(days[3], pytest.approx(4.0))]
    assert quality.gex_zscore_check(gex).collect() == []


def test_flatten_rounds_counts_and_skips_empty_elements(spark):
    from chainmart.sources.chain import chain_flatten
    from chainmart.sources.schemas import CHAIN_DOCS, CHAIN_OPTION_ELEMENT

    def element(symbol, oi, volume):
        e = {f.name: None for f in CHAIN_OPTION_ELEMENT.fields}
        e.update(option=symbol, open_interest=oi, volume=volume, bid_size=2.0, ask_size=-0.5)
        return e

    ts = dt.datetime(2026, 7, 1, 20, 45)
    # Made-up provider documents for the test.
    docs = spark.createDataFrame(
        [
            (1, D(2026, 7, 1), "ABC", "p", ts, "2026-07-01 16:15:00",
             {"close": 25.5, "options": [element("ABC260717C00025000", 12.5, -12.5), element(None, 1.0, 1.0),
                                         element("ABC260717P00025000", 3.0e9, None)]}),
            (2, D(2026, 7, 1), "ABC", "p", ts, "x", {"close": None, "options": []}),
            (3, D(2026, 7, 1), "ABC", "p", ts, "x", None),
        ],
        CHAIN_DOCS,
    )
    rows = {r.option_symbol: r for r in chain_flatten(docs).collect()}
    assert set(rows) == {"ABC260717C00025000", "ABC260717P00025000"}
    call = rows["ABC260717C00025000"]
    assert (call.open_interest, call.volume, call.bid_size, call.ask_size) == (13, -13, 2, -1)
    assert (call.underlying_close, call.feed_timestamp, call.pull_ts_utc) == (25.5, "2026-07-01 16:15:00", ts)
    assert (rows["ABC260717P00025000"].open_interest, rows["ABC260717P00025000"].volume) == (None, None)


def test_reconcile_reports_farthest_value_and_rule_severity(spark):
    d = D(2026, 7, 1)
    snap = spark.createDataFrame([(d, "ABC", 30.0, 1.0)], "pull_date date, ticker string, max_pain_strike double, pc_ratio double")
    bars = spark.createDataFrame([(d, "ABC", 100.0), (d, "XYZ", 50.0)], "trade_date date, ticker string, close double")
    # Made-up outside values for the test.
    ext = spark.createDataFrame(
        [(d, "ABC", "max_pain", 31.0, "s"), (d, "ABC", "max_pain", 28.0, "s"), (d, "ABC", "pc_ratio", 1.01, "s"),
         (d, "ABC", "close", 100.05, "s"), (d, "ABC", "Close", 500.0, "s"), (d, "XYZ", "close", None, "s")],
        "pull_date date, ticker string, metric string, value double, source string",
    )
    rules = spark.createDataFrame(
        [("max_pain", "v", "warn", "relative", 0.05), ("pc_ratio", "v", "warn", "absolute", 0.02), ("close", "v", "fail", "relative", 0.001)],
        "metric string, source string, severity string, mode string, tolerance double",
    )
    got = {(r.ticker, r.metric): r for r in quality.reconcile_metrics(snap, bars, ext, rules).collect()}
    assert (got[("ABC", "max_pain")].external_value, got[("ABC", "max_pain")].status) == (28.0, "warn")
    assert got[("ABC", "max_pain")].abs_difference == pytest.approx(2.0)
    assert got[("ABC", "pc_ratio")].status == "pass"
    assert (got[("ABC", "close")].external_value, got[("ABC", "close")].status) == (100.05, "pass")
    assert (got[("XYZ", "close")].external_value, got[("XYZ", "close")].status) == (None, "unavailable")


def test_upcoming_events_window_and_missing_days(spark):
    as_of = D(2026, 7, 1)
    ev = spark.createDataFrame(
        [(3, as_of, "FOMC", "a", None, "s", None), (1, as_of + dt.timedelta(days=14), "cpi", "b", "high", "s", None),
         (2, as_of + dt.timedelta(days=15), "NFP", "c", None, "s", None), (4, as_of - dt.timedelta(days=1), "NFP", "d", None, "s", None),
         (5, as_of, "FOMC", "a", None, "s", None)],
        "event_id bigint, event_date date, event_type string, event_name string, impact string, source string, ticker string",
    )
    assert [r.event_id for r in cal.upcoming_events(ev, as_of).collect()] == [3, 5, 1]
    hol = spark.createDataFrame([(D(2026, 7, 3), "X", "Day", False)], "holiday_date date, exchange string, holiday_name string, early_close boolean")
    calendar = cal.trading_calendar(hol, ev.limit(0), "2026-06-01", "2026-07-31")
    chain = spark.createDataFrame([("ABC", D(2026, 6, 29)), ("ABC", D(2026, 7, 1)), ("ABC", D(2026, 7, 7)), ("XYZ", D(2026, 7, 1))],
                                  "ticker string, pull_date date")
    got = sorted((r.ticker, r.missing_date) for r in cal.missing_pull_days(chain, calendar).collect())
    assert got == [("ABC", D(2026, 6, 30)), ("ABC", D(2026, 7, 2)), ("ABC", D(2026, 7, 6))]


def test_freshness_grades_by_age(spark):
    at = dt.datetime(2026, 7, 10, 12, 0)
    loads = spark.createDataFrame(
        [("A", at - dt.timedelta(hours=26)), ("B", at - dt.timedelta(hours=26, minutes=1)), ("C", at - dt.timedelta(hours=48, seconds=1))],
        "ticker string, pull_ts_utc timestamp_ntz",
    )
    bars = spark.createDataFrame([("A", at)], "ticker string, pull_ts_utc timestamp_ntz")
    got = {(r.table_name, r.ticker): (r.age_hours, r.status) for r in quality.freshness_check(loads, bars, at).collect()}
    assert got[("chain_quotes", "A")] == (26.0, "pass")
    assert got[("chain_quotes", "B")][1] == "warn"
    assert got[("chain_quotes", "C")][1] == "error"
    assert got[("bar_history", "A")] == (0.0, "pass")


def test_scorecard_status_rules(spark):
    empty = spark.createDataFrame([], "x int")
    one = spark.createDataFrame([(1,)], "x int")
    fresh_warn = spark.createDataFrame([("warn",), ("pass",)], "status string")
    fresh_mixed = spark.createDataFrame([("warn",), ("error",)], "status string")
    recon = spark.createDataFrame([("warn",), ("unavailable",), ("pass",)], "status string")
    nulls = spark.createDataFrame([(1,)], "y int")

    def card(freshness):
        rows = quality.quality_scorecard(empty, one, empty, empty, empty, nulls, empty, freshness, recon).collect()
        return {r.control_class: (r.violation_count, r.status) for r in rows}

    c = card(fresh_warn)
    assert c["primary_key"] == (0, "pass")
    assert c["duplicates"] == (1, "fail")
    assert c["null_rate"] == (1, "fail")
    assert c["freshness"] == (1, "warn")
    assert c["reconciliation"] == (1, "warn")
    assert card(fresh_mixed)["freshness"] == (2, "fail")


def test_seed_checks(spark):
    hol = spark.createDataFrame(
        [(D(2026, 1, 1), "X", "A", False), (D(2026, 1, 1), "X", "A", False), (None, "X", "B", False), (D(2026, 2, 1), "X", None, True)],
        "holiday_date date, exchange string, holiday_name string, early_close boolean",
    )
    ev = spark.createDataFrame(
        [(1, D(2026, 1, 5), "FOMC", "a", None, "s", None), (2, D(2026, 1, 6), " CPI", "b", None, "s", None),
         (3, None, "nfp", "c", None, "s", None), (4, D(2026, 1, 7), None, "d", None, "s", None)],
        "event_id bigint, event_date date, event_type string, event_name string, impact string, source string, ticker string",
    )
    got = sorted((r.check, r.table_name, r.row_ref, r.detail) for r in quality.holiday_seed_check(hol, ev).collect())
    assert got == sorted([
        ("not_null", "holidays", None, None),
        ("not_null", "market_events", "3", None),
        ("unique", "holidays", "2026-01-01", "2"),
        ("accepted_values", "market_events", "2", " CPI"),
        ("accepted_values", "market_events", "3", "nfp"),
    ], key=lambda t: tuple("" if v is None else v for v in t))


def test_duplicate_key_checks(spark):
    t1, t2 = dt.datetime(2026, 7, 1, 20), dt.datetime(2026, 7, 1, 22)
    d = D(2026, 7, 1)
    chain = spark.createDataFrame(
        [(d, "ABC260717C00025000", t1), (d, "ABC260717C00025000", t1), (d, "ABC260717C00025000", t2),
         (d, "abc260717C00025000", t1), (d, " ABC260717C00025000", t1), (d, None, t1), (d, None, t1)],
        "pull_date date, option_symbol string, pull_ts_utc timestamp_ntz",
    )
    got = [(r.option_symbol, r.row_count, r.distinct_loads) for r in quality.chain_duplicate_keys(chain).collect()]
    assert got == [("ABC260717C00025000", 3, 2)]
    bars = spark.createDataFrame([(d, "X", 1.0), (d, "X", None), (d, "X", 1.0), (d, "Y", 2.0)], "trade_date date, ticker string, close double")
    assert [(r.ticker, r.row_count, r.distinct_closes) for r in quality.bar_duplicate_keys(bars).collect()] == [("X", 3, 1)]


def test_flow_summary_ties_and_empty_subsets(spark):
    d1, d2 = D(2026, 7, 1), D(2026, 7, 2)
    flow = spark.createDataFrame(
        [
            (d1, "ABC", D(2026, 9, 18), 30.0, "call", 10, 200, 0.5, "POSITION_BUILD"),
            (d1, "ABC", D(2026, 8, 21), 25.0, "put", 20, -200, 0.25, "POSITION_BUILD"),
            (d1, "ABC", D(2026, 8, 21), 35.0, "call", 600, 5, 0.5, "UNUSUAL_FLOW"),
            (d2, "ABC", D(2026, 8, 21), 35.0, "call", 7, 0, 0.5, "TRADING_CHURN"),
        ],
        "pull_date date, ticker string, expiry date, strike double, option_type string, volume int, oi_delta_1d int, "
        "delta_weighted_volume double, flow_pressure_label string",
    )
    got = {r.pull_date: r for r in signals.flow_summary(flow).collect()}
    a = got[d1]
    assert (a.total_contracts, a.total_volume, a.call_volume, a.put_volume) == (3, 630, 610, 20)
    assert a.volume_call_put_ratio == 30.5
    assert (a.unusual_flow_count, a.unusual_flow_volume, a.unusual_delta_volume) == (1, 600, 0.5)
    assert (a.position_build_count, a.position_build_oi_delta, a.top_build_strike) == (2, 0, 25.0)
    assert a.flow_signal == "NORMAL"
    b = got[d2]
    assert (b.volume_call_put_ratio, b.unusual_flow_count, b.position_build_count, b.top_build_strike) == (None, 0, 0, None)


def test_snapshot_spot_nearest_expiry_and_zero_spot(spark):
    d = D(2026, 7, 1)
    early, late = dt.datetime(2026, 7, 1, 20), dt.datetime(2026, 7, 1, 22)
    near, far = D(2026, 7, 17), D(2026, 8, 21)

    def fact(ticker, expiry, strike, side, oi, spot, ts):
        return Row(pull_date=d, ticker=ticker, expiry=expiry, strike=strike, option_type=side, open_interest=oi,
                   gex_contribution=1.0, implied_vol=0.5, dte=(expiry - d).days, series_type="MONTHLY", pull_ts_utc=ts, spot=spot)

    facts = spark.createDataFrame([
        fact("ABC", near, 20.0, "call", 10, 24.0, early),
        fact("ABC", near, 30.0, "put", 10, 25.0, late),
        fact("ABC", near, 25.0, "call", 1, 26.0, late),
        fact("ABC", far, 40.0, "put", 100, 25.0, early),
        fact("ZER", near, 10.0, "call", 5, 0.0, early),
    ])
    snap = {r.ticker: r for r in exposure.daily_snapshot(facts).collect()}
    assert snap["ABC"].spot == 26.0
    nearest = exposure.max_pain_nearest(exposure.max_pain_by_expiry(exposure.pain_curve(facts))).collect()
    assert {(r.ticker, r.expiry) for r in nearest} == {("ABC", near), ("ZER", near)}
    assert snap["ABC"].max_pain_strike == [r.max_pain_strike for r in nearest if r.ticker == "ABC"][0]
    assert snap["ZER"].spot == 0.0 and snap["ZER"].max_pain_convergence_pct is None


def test_trend_means_ignore_nulls_and_zero_spot(spark):
    days = [D(2026, 3, 2) + dt.timedelta(days=i) for i in range(3)]
    snap = spark.createDataFrame(
        [Row(pull_date=days[0], ticker="ABC", spot=20.0, net_gex=1.0, max_pain_strike=21.0, pc_ratio=1.0),
         Row(pull_date=days[1], ticker="ABC", spot=0.0, net_gex=2.0, max_pain_strike=21.0, pc_ratio=None),
         Row(pull_date=days[2], ticker="ABC", spot=22.0, net_gex=3.0, max_pain_strike=None, pc_ratio=3.0)],
        "pull_date date, ticker string, spot double, net_gex double, max_pain_strike double, pc_ratio double",
    )
    t = signals.gex_trend(snap).orderBy("pull_date").collect()
    assert [r.pc_ratio_avg_5d for r in t] == [1.0, 1.0, 2.0]
    assert t[0].max_pain_distance_pct == pytest.approx(5.0)
    assert t[1].max_pain_distance_pct is None and t[2].max_pain_distance_pct is None
    assert [r.spot_delta_1d for r in t] == [None, -20.0, 22.0]


def test_iv_window_is_366_calendar_dates(spark):
    d = D(2026, 6, 1)
    dates = [d - dt.timedelta(days=366), d - dt.timedelta(days=365), d]
    atm = spark.createDataFrame(
        [Row(pull_date=x, ticker="ABC", expiry_bucket="NEAR", spot=20.0, iv_atm=v, atm_strike=20.0, dte=30)
         for x, v in zip(dates, [0.1, 0.2, 0.3])]
    )
    last = [r for r in signals.iv_percentile(atm, min_obs=2).collect() if r.pull_date == d][0]
    assert (last.history_days, last.iv_min_trailing, last.iv_percentile_252d, last.iv_regime) == (2, 0.2, 100.0, "IV_HIGH")


def test_monitor_theta_boundaries_and_near_iv(spark):
    expiry = D(2026, 12, 31)
    days = [expiry - dt.timedelta(days=n) for n in (121, 120, 61, 60)]
    pos = spark.createDataFrame([("p1", "ABC", 20.0, expiry, 10, 3)],
                                "position_id string, ticker string, warrant_strike double, warrant_expiry date, warrant_qty int, share_qty int")
    snap = spark.createDataFrame([Row(pull_date=x, ticker="ABC", spot=25.0) for x in days])
    iv = spark.createDataFrame(
        [Row(pull_date=days[0], ticker="ABC", expiry_bucket="NEAR", iv_atm=0.4, iv_percentile_252d=None, iv_regime="INSUFFICIENT_DATA", history_days=5),
         Row(pull_date=days[0], ticker="ABC", expiry_bucket="FAR", iv_atm=0.9, iv_percentile_252d=None, iv_regime="INSUFFICIENT_DATA", history_days=5)],
        "pull_date date, ticker string, expiry_bucket string, iv_atm double, iv_percentile_252d double, iv_regime string, history_days bigint",
    )
    rows = positions.position_monitor(pos, snap, iv).orderBy("pull_date").collect()
    assert [r.theta_regime for r in rows] == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]
    first = rows[0]
    assert (first.intrinsic_total, first.share_position_value, first.total_position_value) == (50.0, 75.0, 125.0)
    assert (first.moneyness_pct, first.distance_to_strike_pct, first.moneyness) == (25.0, -20.0, "ITM")
    assert (first.iv_atm, first.iv_history_days) == (0.4, 5)
    assert rows[1].iv_atm is None


def test_true_range_skips_missing_terms(spark):
    bars = spark.createDataFrame(
        [Row(trade_date=D(2026, 1, 5) + dt.timedelta(days=i), ticker="X", provider="p", source_symbol="X", open=1.0,
             high=h, low=lo, close=c, volume=1, pull_ts_utc=dt.datetime(2026, 1, 20))
         for i, (h, lo, c) in enumerate([(10.0, 8.0, 9.0), (None, 7.0, 8.0), (None, None, 9.0), (12.0, 10.0, 11.0)])],
        "trade_date date, ticker string, provider string, source_symbol string, open double, high double, low double, "
        "close double, volume bigint, pull_ts_utc timestamp_ntz",
    )
    facts = indicators.bar_facts(bars, period=2).orderBy("trade_date").collect()
    assert [r.tr for r in facts] == [2.0, 2.0, None, 3.0]
    assert [r.atr14 for r in facts] == [None, 2.0, 2.0, 3.0]


def test_later_pull_supersedes_and_rejects_explain_the_rest(spark):
    pull = D(2026, 1, 2)
    t1, t2 = dt.datetime(2026, 1, 2, 20), dt.datetime(2026, 1, 2, 23)
    sym = "ABC260320C00030000"
    chain = _chain(spark, [
        (pull, sym, 100, 0.05, 24.0, t1),
        (pull, sym, 120, 0.05, 25.0, t2),
        (pull, "ABC1260320C00030000", 100, 0.05, 24.0, t1),
        (pull, "ABC260320P00030000", 0, 0.05, 24.0, t1),
        (pull, "ABC260320P00025000", 50, 0.05, None, t1),
        (pull, "ABC260105C00030000", 50, 0.05, 24.0, t1),
    ])
    pos = spark.createDataFrame([], "position_id string, ticker string, warrant_strike double, warrant_expiry date, warrant_qty int, share_qty int")
    facts = contracts.contract_facts(chain, pos).collect()
    assert [(r.option_symbol, r.open_interest, r.spot) for r in facts] == [(sym, 120, 25.0)]
    reasons = sorted((r.option_symbol, r.reason) for r in contracts.fact_rejects(chain).collect())
    assert reasons == sorted([
        (sym, "superseded"), ("ABC1260320C00030000", "undecodable"), ("ABC260320P00030000", "no_open_interest"),
        ("ABC260320P00025000", "no_spot"), ("ABC260105C00030000", "near_expiry"),
    ])


def test_trailing_atr_percentile_window(spark):
    facts = spark.createDataFrame(
        [Row(trade_date=D(2026, 1, 5) + dt.timedelta(days=i), ticker="X", atr14=v) for i, v in enumerate([None, 3.0, 1.0, 2.0, 2.0, 0.5])],
        "trade_date date, ticker string, atr14 double",
    )
    rows = indicators.atr_percentile_trailing(facts, rows=3).orderBy("trade_date").collect()
    assert [r.window_rows for r in rows] == [1, 2, 3, 3, 3]
    assert [r.atr_percentile_trailing for r in rows] == [None, 0.0, 50.0, 50.0, 0.0]


def test_top_flow_chooses_the_day_before_the_label_filter(spark):
    from chainmart.operators import serving

    d1, d2 = D(2026, 7, 1), D(2026, 7, 2)
    flow = spark.createDataFrame(
        [(d1, "ABC", "S1", 30.0, D(2026, 9, 18), "call", 600, 1000, 50, "UNUSUAL_FLOW"),
         (d2, "ABC", "S1", 30.0, D(2026, 9, 18), "call", 5, 1000, 0, "TRADING_CHURN"),
         (d2, "XYZ", "S2", 20.0, D(2026, 9, 18), "put", 0, 900, 300, "POSITION_BUILD"),
         (d2, "XYZ", "S3", 25.0, D(2026, 9, 18), "put", 0, 900, -300, "POSITION_BUILD"),
         (d2, "XYZ", "S4", 15.0, D(2026, 9, 18), "put", 600, 900, 400, "UNUSUAL_FLOW")],
        "pull_date date, ticker string, option_symbol string, strike double, expiry date, option_type string, volume int, "
        "open_interest int, oi_delta_1d int, flow_pressure_label string",
    )
    got = [(r.ticker, r.rank, r.option_symbol) for r in serving.top_flow_latest(flow, k=2).orderBy("ticker", "rank").collect()]
    assert got == [("XYZ", 1, "S4"), ("XYZ", 2, "S2")]


def test_approximate_atr_rank_edges(spark):
    facts = spark.createDataFrame(
        [Row(trade_date=D(2026, 1, 5) + dt.timedelta(days=i), ticker=t, atr14=v)
         for i, (t, v) in enumerate([("ONE", 2.0), ("TWO", 1.0), ("TWO", 3.0), ("TIE", 1.0), ("TIE", 1.0), ("TIE", 5.0)])],
        "trade_date date, ticker string, atr14 double",
    )
    exact = {(r.ticker, r.trade_date): r.atr_percentile_60d for r in indicators.atr_percentile(facts).collect()}
    for r in indicators.atr_percentile_approx(facts).collect():
        assert abs(r.atr_percentile_60d - exact[(r.ticker, r.trade_date)]) <= 1.0
    assert sorted(v for (t, _), v in exact.items() if t == "TIE") == [0.0, 0.0, 100.0]


def test_atr_rank_rounds_halves_exactly(spark):
    import datetime as dt

    from chainmart.operators.indicators import atr_percentile

    start = dt.date(2026, 1, 1)
    bars = spark.createDataFrame([("A", start + dt.timedelta(n), float(n)) for n in range(161)] + [("B", start, 1.0)], "ticker string, trade_date date, atr14 double")
    got = {(r.ticker, r.atr14): r.atr_percentile_60d for r in atr_percentile(bars).collect()}
    # The 24th of 161 bars: 100 * 23 / 160 = 14.375.
    assert got["A", 23.0] == 14.38 and got["A", 160.0] == 100.0 and got["A", 0.0] == 0.0 and got["B", 1.0] == 0.0


def test_strikes_must_be_plain_numbers(spark):
    from pyspark.sql import functions as F

    from chainmart.functions.symbols import decode_option_symbol

    strikes = {"00020500": 20.5, "  -20500": -20.5, "+2.05e4 ": 20.5, "0002050D": None, "Infinity": None, "     NaN": None, "0x000001": None}
    rows = spark.createDataFrame([(f"ABC260619C{k}", k) for k in strikes], "symbol string, digits string")
    strike = decode_option_symbol(F.col("symbol"), F.lit("ABC"))[2]
    assert {r.digits: r.strike for r in rows.select("digits", strike.alias("strike")).collect()} == strikes


def test_briefing_events_of_two_tickers(spark):
    import datetime as dt

    from chainmart.plans.briefing import ticker_events

    def june(n):
        return dt.date(2026, 6, n)

    days = spark.createDataFrame([("A", june(1)), ("B", june(10))], "ticker string, pull_date date")
    events = [(1, june(1), "CPI", None), (2, june(15), "EARNINGS", "A"), (3, june(15), "EARNINGS", "B"), (4, june(16), "FOMC", None), (5, june(25), "NFP", None), (6, june(2), "EARNINGS", "C")]
    table = spark.createDataFrame([(i, d, k, k, "high", t) for i, d, k, t in events], "event_id long, event_date date, event_type string, event_name string, impact string, ticker string")
    got = {r.ticker: [e.event_id for e in r.upcoming_events] for r in ticker_events(days, table).collect()}
    assert got == {"A": [1, 2], "B": [3, 4]}


def test_restated_snapshots_name_what_changed(spark):
    from chainmart.operators.outcomes import snapshot_restatements

    one, two = D(2026, 1, 2), D(2026, 1, 5)
    call = "ABC260320C00030000"
    chain = _chain(spark, [
        (one, call, 100, 0.05, 24.0, dt.datetime(2026, 1, 2, 20)),
        (one, call, 100, 0.05, 25.0, dt.datetime(2026, 1, 2, 20, 11)),
        (two, call, 100, 0.05, 24.0, dt.datetime(2026, 1, 5, 20)),
        (two, call, 100, 0.05, 24.0, dt.datetime(2026, 1, 5, 23)),
        (two, "ABC260320P00030000", 50, 0.05, 24.0, dt.datetime(2026, 1, 5, 20, 10)),
    ])
    pos = spark.createDataFrame([], "position_id string, ticker string, warrant_strike double, warrant_expiry date, warrant_qty int, share_qty int")
    rows = snapshot_restatements(chain, pos).collect()
    # On the second day a late copy changed nothing.
    assert [(r.pull_date, r.first_spot, r.final_spot, r.first_max_pain_strike, r.final_max_pain_strike, r.late_rows) for r in rows] == [(one, 24.0, 25.0, 30.0, 30.0, 1)]
    assert rows[0].first_net_gex == pytest.approx(0.05 * 100 * 100 * 24**2 * 0.01) and rows[0].final_net_gex == pytest.approx(0.05 * 100 * 100 * 25**2 * 0.01)
