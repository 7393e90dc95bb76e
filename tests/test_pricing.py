"""Repaired Greeks and flip levels against plain scalar formulas."""

import datetime as dt
import math
from statistics import NormalDist

import pytest

from chainmart.operators import outcomes, pricing, quality

NORMAL = NormalDist()
FACTS = (
    "pull_date date, ticker string, option_symbol string, expiry date, option_type string, strike double, spot double, bid double, ask double, "
    "mid_price double, implied_vol double, delta double, gamma double, dte int, open_interest int, pull_ts_utc timestamp_ntz"
)


def contract(symbol, side="call", strike=100.0, spot=100.0, mid=None, vol=None, delta=None, gamma=None, dte=73, oi=10, bid=None, ask=None):
    day = dt.date(2026, 6, 1)
    return (day, "A", symbol, day + dt.timedelta(dte), side, strike, spot, bid, ask, mid, vol, delta, gamma, dte, oi, dt.datetime(2026, 6, 1, 20))


def model(side, strike, vol, spot=100.0, dte=73):
    """(price, delta, gamma) by the textbook formulas."""
    spread = vol * math.sqrt(dte / 365)
    d1 = math.log(spot / strike) / spread + spread / 2
    sign = 1 if side == "call" else -1
    price = sign * (spot * NORMAL.cdf(sign * d1) - strike * NORMAL.cdf(sign * (d1 - spread)))
    return price, sign * NORMAL.cdf(sign * d1), NORMAL.pdf(d1) / (spot * spread)


@pytest.mark.parametrize("side", ["call", "put"])
@pytest.mark.parametrize("strike", [70.0, 100.0, 130.0])
@pytest.mark.parametrize("vol", [0.45, 1.5, 4.9])
def test_volatility_is_found_from_the_price(spark, side, strike, vol):
    price, delta, gamma = model(side, strike, vol)
    row = pricing.greeks_repair(spark.createDataFrame([contract("x", side, strike, mid=price)], FACTS)).first()
    # The price above intrinsic value counts to 6 places.
    assert row.source == "price" and (row.implied_vol, row.delta, row.gamma) == pytest.approx((vol, delta, gamma), rel=1e-5)
    assert row.gex_contribution == pytest.approx((1 if side == "call" else -1) * row.gamma * 10 * 100 * 100**2 * 0.01)


def test_what_cannot_be_repaired_stays_missing(spark):
    rows = [
        contract("whole", vol=0.4, delta=0.5, gamma=0.02), contract("delta", vol=0.4, gamma=0.02), contract("zero", vol=0.0, delta=0.6, mid=5.0),
        contract("no side", None, vol=0.4, gamma=0.02), contract("no spot", spot=0.0, vol=0.4), contract("no strike", strike=0.0, mid=5.0),
        contract("no price", vol=-1.0, delta=0.5), contract("too dear", mid=99.9), contract("no time value", strike=90.0, mid=10.009),
    ]
    got = {r.option_symbol: (r.source, r.implied_vol, r.delta, r.gamma) for r in pricing.greeks_repair(spark.createDataFrame(rows, FACTS)).collect()}
    assert got.pop("delta") == ("feed", 0.4, pytest.approx(model("call", 100, 0.4)[1]), 0.02)
    source, vol, delta, gamma = got.pop("zero")
    assert (source, delta) == ("price", 0.6) and model("call", 100, vol)[0] == pytest.approx(5.0, abs=1e-6) and gamma == pytest.approx(model("call", 100, vol)[2])
    assert got == {
        "no side": ("none", 0.4, None, 0.02), "no spot": ("none", 0.4, None, None), "no strike": ("none", None, None, None),
        "no price": ("none", None, 0.5, None), "too dear": ("none", None, None, None), "no time value": ("none", None, None, None),
    }
    assert pricing.greeks_repair(spark.createDataFrame([], FACTS)).collect() == []


def test_flip_level_lies_between_puts_and_calls(spark):
    rows = [contract("c", "call", 110.0, vol=0.3), contract("p", "put", 90.0, vol=0.3), contract("ignored", "put", 90.0, vol=0.0)]
    row = pricing.gamma_flip_level(spark.createDataFrame(rows, FACTS)).first()

    def exposure(x):
        return (model("call", 110.0, 0.3, x)[2] - model("put", 90.0, 0.3, x)[2]) * 10 * x * x

    levels = [float(p) for p in range(80, 121)]
    at = next(x for x in levels if exposure(x) * exposure(x + 1) < 0)
    assert row.spot_gex == pytest.approx(exposure(100.0))
    assert row.flip_level == pytest.approx(at + exposure(at) / (exposure(at) - exposure(at + 1)))
    assert row.flip_distance_pct == pytest.approx(row.flip_level - 100)
    assert pricing.gamma_flip_level(spark.createDataFrame(rows[:1], FACTS)).first().flip_level is None


def test_quotes_that_cannot_all_be_right(spark):
    rows = [
        contract("crossed", strike=100.0, bid=5.0, ask=4.0), contract("far", strike=120.0, bid=4.5, ask=5.0), contract("same", strike=100.0, bid=4.0, ask=6.0),
        contract("cheap", "put", 110.0, bid=1.0, ask=9.98), contract("cent", "put", 110.0, bid=1.0, ask=9.99), contract("no bid", strike=130.0, bid=0.0, ask=0.0),
        contract("low put", "put", 90.0, bid=9.985, ask=10.0), contract("no side", None, bid=9.0, ask=1.0),
    ]
    got = {(r.check_name, r.option_symbol, r.value, round(r.compared_with, 6)) for r in quality.quote_consistency_check(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {("crossed", "crossed", 5.0, 4.0), ("strike_order", "far", 4.5, 4.0), ("below_intrinsic", "cheap", 9.98, 10.0), ("strike_order", "low put", 9.985, 9.98)}


def test_event_study_counts_price_rows_from_the_event(spark):
    bars = [("A", dt.date(2026, 6, d), c) for d, c in ((1, 100.0), (2, 110.0), (5, 99.0), (8, 99.0), (9, 0.0))] + [("B", dt.date(2026, 6, 1), 50.0), ("B", dt.date(2026, 6, 2), 55.0)]
    events = [(dt.date(2026, 6, 3), " fomc", None), (dt.date(2026, 6, 3), "FOMC", None), (dt.date(2026, 6, 2), "EARNINGS", "B"), (dt.date(2026, 6, 9), "CPI", None)]
    atm = [(dt.date(2026, 6, 2), "A", "NEAR", 0.5), (dt.date(2026, 6, 5), "A", "NEAR", 0.4), (dt.date(2026, 6, 8), "A", "FAR", 0.9)]
    found = outcomes.event_study(
        spark.createDataFrame(events, "event_date date, event_type string, ticker string"),
        spark.createDataFrame(bars, "ticker string, trade_date date, close double"),
        spark.createDataFrame(atm, "pull_date date, ticker string, expiry_bucket string, iv_atm double"), reach=1,
    )
    usual = 0.2 / 3
    got = {(r.event_type, r.day_offset): tuple(None if x is None else round(x, 9) for x in r[2:]) for r in found.collect()}
    assert got == {
        ("FOMC", -1): (1, 0.1, round(0.1 / usual, 9), None), ("FOMC", 0): (1, -0.1, round(0.1 / usual, 9), -0.1), ("FOMC", 1): (1, 0.0, 0.0, None),
        ("EARNINGS", 0): (1, 0.1, 1.0, None),
    }
