"""What came of the mart's signals and positions: prices after a signal, implied
against realised volatility, explained profit and possible losses."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import safe_div
from chainmart.operators.contracts import contract_facts
from chainmart.operators.exposure import DAY, daily_snapshot
from chainmart.operators.indicators import adx, atr_percentile_trailing, directional_index, regime_label

TRADING_DAYS = 252
RETURN_ROWS = 20
HORIZONS = (1, 5, 20)
FIRST_VIEW_MINUTES = 10
EVENT_WAIT = 4
EVENT_REACH = 5
RESTATED = ("spot", "max_pain_strike", "net_gex", "pc_ratio")


def as_of(left: DataFrame, date: str, right: DataFrame, right_date: str, by: str = "ticker") -> DataFrame:
    """``left`` with ``found``, the latest row of ``right`` of the same ``by`` dated on or before ``date``."""
    one = left.select(F.col(by).alias("_by"), F.col(date).alias("_at"), F.lit(1).alias("_kind"), F.struct("*").alias("_row"))
    two = right.select(F.col(by).alias("_by"), F.col(right_date).alias("_at"), F.lit(0).alias("_kind"), F.struct("*").alias("_found"))
    w = Window.partitionBy("_by").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = one.unionByName(two, allowMissingColumns=True).withColumn("found", F.last("_found", ignorenulls=True).over(w))
    return both.filter(F.col("_kind") == 1).select("_row.*", "found")


def priced_bars(bar_facts: DataFrame) -> DataFrame:
    """Bars with a close above 0, and the ticker's previous such close."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return bar_facts.filter(F.col("close") > 0).select("ticker", "trade_date", "close", F.lag("close").over(w).alias("prev_close"))


def iv_skew(facts: DataFrame, delta: float = 0.25, reach: float = 0.1) -> DataFrame:
    """Per day and expiry: implied volatility of the put and the call nearest the
    given absolute delta (ties: smaller strike) and how much dearer the put is.

    A contract whose delta is more than ``reach`` away does not count.
    """
    rows = facts.filter((F.col("implied_vol") > 0) & F.col("delta").isNotNull() & F.col("option_type").isin("put", "call"))

    def nearest(side: str, wanted: float) -> Column:
        away = F.round(F.abs(F.col("delta") - wanted), 6)
        return F.min(F.when((F.col("option_type") == side) & (away <= reach), F.struct(away.alias("away"), "strike", "implied_vol"))).alias(side)

    best = rows.groupBy(*DAY, "expiry", "dte").agg(nearest("put", -delta), nearest("call", delta))
    return best.select(
        *DAY, "expiry", "dte",
        F.col("put.strike").alias("put_strike"), F.col("put.implied_vol").alias("put_iv"),
        F.col("call.strike").alias("call_strike"), F.col("call.implied_vol").alias("call_iv"),
        (F.col("put.implied_vol") - F.col("call.implied_vol")).alias("skew"),
    )


def iv_vs_realized(atm: DataFrame, bar_facts: DataFrame, rows: int = RETURN_ROWS) -> DataFrame:
    """At-the-money IV beside the volatility of the ticker's latest ``rows`` daily
    log returns up to the pull date and of its first ``rows`` after it.

    Returns are numbered per ticker, so both volatilities are looked up by number.
    """
    series = Window.partitionBy("ticker").orderBy("trade_date")
    returns = priced_bars(bar_facts).filter(F.col("prev_close").isNotNull()).withColumns({"r": F.ln(F.col("close") / F.col("prev_close")), "number": F.row_number().over(series)})
    spread = F.stddev_samp("r").over(series.rowsBetween(-(rows - 1), 0)) * math.sqrt(TRADING_DAYS)
    known = returns.select("ticker", "trade_date", "number", spread.alias("vol"))
    vols = known.filter(F.col("number") >= rows).select("ticker", "number", "vol")
    dated = as_of(atm, "pull_date", known.select("ticker", "trade_date", "number"), "trade_date").withColumn("number", F.coalesce("found.number", F.lit(0)))
    both = dated.join(vols.withColumnRenamed("vol", "realized_vol"), ["ticker", "number"], "left").join(
        vols.select("ticker", (F.col("number") - rows).alias("number"), F.col("vol").alias("next_realized_vol")), ["ticker", "number"], "left"
    )
    iv = F.col("iv_atm")
    return both.select(
        *DAY, "expiry_bucket", "iv_atm", "realized_vol", "next_realized_vol",
        (iv - F.col("realized_vol")).alias("iv_premium"), (iv - F.col("next_realized_vol")).alias("earned_premium"),
    )


def max_pain_outcome(by_expiry: DataFrame, snapshot: DataFrame, bar_facts: DataFrame) -> DataFrame:
    """Per past expiry: distance of price to the last known max pain strike, then
    and at the last close up to the expiry."""
    last = by_expiry.groupBy("ticker", "expiry").agg(F.max(F.struct("pull_date", "max_pain_strike")).alias("last")).select("ticker", "expiry", "last.*")
    known = last.join(snapshot.select(*DAY, "spot"), ["ticker", "pull_date"], "left")
    ended = known.join(bar_facts.groupBy("ticker").agg(F.max("trade_date").alias("until")), "ticker").filter(F.col("expiry") <= F.col("until"))
    closes = bar_facts.filter(F.col("close").isNotNull()).select("ticker", "trade_date", "close")
    settled = as_of(ended, "expiry", closes, "trade_date").filter(F.col("found.trade_date") > F.col("pull_date"))
    before, after = (F.abs(F.col(c) - F.col("max_pain_strike")) for c in ("spot", "found.close"))
    return settled.select(
        "ticker", "expiry", "pull_date", "max_pain_strike", "spot",
        F.col("found.trade_date").alias("settle_date"), F.col("found.close").alias("settle_close"),
        before.alias("distance_before"), after.alias("distance_at_expiry"), (before - after > 1e-9).alias("converged"),
    )


def position_pnl_attribution(marks: DataFrame) -> DataFrame:
    """Split each position's change in value since its previous row by that row's
    Greeks: spot, curvature, days passed and volatility, and the rest."""
    w = Window.partitionBy("position_id").orderBy("pull_date")
    before = F.lag(F.struct("pull_date", "spot", "implied_vol", "warrant_market_value", "delta", "gamma", "theta", "vega")).over(w)
    rows = marks.withColumn("b", before).filter(F.col("b").isNotNull())
    qty, moved = F.col("warrant_qty"), F.col("spot") - F.col("b.spot")
    parts = {
        "delta_pnl": F.col("b.delta") * moved * qty,
        "gamma_pnl": F.col("b.gamma") / 2 * moved * moved * qty,
        "theta_pnl": F.col("b.theta") * F.datediff("pull_date", "b.pull_date") * qty,
        "vega_pnl": F.col("b.vega") * 100 * (F.col("implied_vol") - F.col("b.implied_vol")) * qty,
    }
    change = F.col("warrant_market_value") - F.col("b.warrant_market_value")
    unexplained = change
    for part in parts.values():
        unexplained = unexplained - part
    return rows.select(
        "pull_date", "position_id", "ticker", F.col("b.pull_date").alias("prior_date"), change.alias("value_change"),
        *[c.alias(name) for name, c in parts.items()], unexplained.alias("unexplained_pnl"), (moved * F.col("share_qty")).alias("share_pnl"),
    )


def position_risk(marks: DataFrame, bar_facts: DataFrame) -> DataFrame:
    """One-day loss of each position if the ticker's past daily moves came again,
    from the Greeks of its latest complete row: 95 % and 99 % values and the worst.

    A position's simulated results are as many as its ticker has daily bars.
    """
    complete = marks.filter(F.col("delta").isNotNull() & F.col("gamma").isNotNull())
    latest = complete.groupBy("position_id").agg(F.max(F.struct("pull_date", "ticker", "spot", "delta", "gamma", "warrant_qty", "share_qty")).alias("p")).select("position_id", "p.*")
    moves = priced_bars(bar_facts).filter(F.col("prev_close").isNotNull()).select("ticker", "trade_date", (F.col("close") / F.col("prev_close") - 1).alias("r"))
    moved = F.col("spot") * F.col("r")
    pnl = (F.col("delta") * F.col("warrant_qty") + F.col("share_qty")) * moved + F.col("gamma") / 2 * F.col("warrant_qty") * moved * moved
    held = latest.join(moves, "ticker").filter(F.col("trade_date") <= F.col("pull_date"))
    each = held.groupBy("position_id", "ticker", "pull_date", "spot").agg(F.array_sort(F.collect_list(pnl)).alias("pnls"))
    n = F.size("pnls")

    def loss(percent: int) -> Column:
        return -F.get("pnls", F.ceil(n * percent / 100).cast("int") - 1)

    return each.filter(n > 0).select("position_id", "ticker", "pull_date", "spot", n.cast("bigint").alias("moves"), loss(5).alias("var_95"), loss(1).alias("var_99"), (-F.get("pnls", F.lit(0))).alias("worst_loss"))


def causal_regime(bar_facts: DataFrame) -> DataFrame:
    """The market regime label with the trailing ATR percentile, so that no later bar counts."""
    trend = adx(directional_index(bar_facts)).select("ticker", "trade_date", "adx14")
    ranked = atr_percentile_trailing(bar_facts).select("ticker", "trade_date", "atr_percentile_trailing")
    return trend.join(ranked, ["ticker", "trade_date"]).select("ticker", "trade_date", regime_label(F.col("adx14"), F.col("atr_percentile_trailing")).alias("regime"))


def signal_backtest(signals: dict[str, DataFrame], bar_facts: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Returns after each signal label, pooled over tickers and days.

    ``signals`` maps a name to rows (ticker, date, label). The return over h is the
    close h price rows later over the day's close, less 1.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    prices = bar_facts.filter(F.col("close") > 0).select("ticker", F.col("trade_date").alias("date"), "close")
    ahead = F.array(*[F.struct(F.lit(h).alias("horizon"), (F.lead("close", h).over(w) / F.col("close") - 1).alias("r")) for h in horizons])
    returns = prices.withColumn("ahead", ahead).select("ticker", "date", F.inline("ahead")).filter(F.col("r").isNotNull())
    labelled = None
    for name, rows in signals.items():
        own = rows.select(F.lit(name).alias("signal"), *rows.columns)
        labelled = own if labelled is None else labelled.unionByName(own)
    return labelled.join(returns, ["ticker", "date"]).groupBy("signal", "label", "horizon").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("ticker").alias("tickers"),
        F.avg("r").alias("mean_return"),
        F.median("r").alias("median_return"),
        F.avg((F.col("r") > 0).cast("double")).alias("hit_rate"),
    )


def _same(a: Column, b: Column) -> Column:
    close = F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9
    return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))


def snapshot_restatements(chain: DataFrame, positions: DataFrame, minutes: int = FIRST_VIEW_MINUTES) -> DataFrame:
    """Ticker-days whose snapshot changed through rows loaded more than
    ``minutes`` after the day's first."""
    day = list(DAY)
    until = chain.groupBy(*day).agg((F.min("pull_ts_utc") + F.expr(f"INTERVAL {int(minutes)} MINUTES")).alias("until"))
    timed = chain.join(until, day)
    in_time = F.coalesce(F.col("pull_ts_utc") <= F.col("until"), F.lit(False))
    late = timed.groupBy(*day).agg(F.count_if(~in_time).alias("late_rows")).filter(F.col("late_rows") > 0)
    # Only days with late rows can differ.
    restated = timed.join(late.select(*day), day, "left_semi")

    def view(rows: DataFrame, name: str) -> DataFrame:
        snapshot = daily_snapshot(contract_facts(rows.drop("until"), positions))
        return snapshot.select(*day, *[F.col(c).alias(f"{name}_{c}") for c in RESTATED])

    both = view(restated.filter(in_time), "first").join(view(restated, "final"), day, "full")
    changed = F.lit(False)
    for c in RESTATED:
        changed = changed | ~_same(F.col(f"first_{c}"), F.col(f"final_{c}"))
    return both.filter(changed).join(late, day).select(*day, *[f"{v}_{c}" for c in RESTATED for v in ("first", "final")], "late_rows")


def bar_feed_revisions(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Fetched versions of stored bars that differ from them, and in which columns."""
    values = ("open", "high", "low", "close", "volume")
    both = fetched.select("trade_date", "ticker", *values).distinct().join(
        stored.select("trade_date", "ticker", *[F.col(c).alias(f"stored_{c}") for c in values]), ["trade_date", "ticker"]
    )
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"stored_{c}")), F.lit(c)) for c in values]))
    return both.withColumn("changed_columns", changed).filter(F.size("changed_columns") > 0).select(
        "trade_date", "ticker", "changed_columns", "stored_close", F.col("close").alias("fetched_close"),
        (safe_div(F.col("close") - F.col("stored_close"), F.col("stored_close")) * 100).alias("close_change_pct"),
    )


def _event_days(prices: DataFrame, events: DataFrame) -> DataFrame:
    """``prices`` rows that are the first within ``EVENT_WAIT`` days from an event, once per event.

    A price row answers for the dates since the row before it, a few at most, so events
    are found by equal dates. Those of one company are looked up by ticker as well.
    """
    kinds = events.select("event_date", F.upper(F.trim("event_type")).alias("event_type"), F.col("ticker").alias("company")).distinct()
    earliest = F.greatest(F.date_sub("date", EVENT_WAIT), F.date_add("prev_date", 1))
    dated = prices.withColumn("event_date", F.explode(F.sequence(earliest, F.col("date"))))
    general = dated.join(kinds.filter(F.col("company").isNull()).drop("company"), "event_date")
    own = dated.join(kinds.withColumnRenamed("company", "ticker"), ["event_date", "ticker"])
    return general.unionByName(own)


def event_study(events: DataFrame, bar_facts: DataFrame, atm: DataFrame, reach: int = EVENT_REACH) -> DataFrame:
    """Mean return, size of move and change in near at-the-money IV on the ``reach``
    price rows before and after each kind of event, pooled over tickers.

    An event without a ticker concerns all. The size of a move is relative to the
    ticker's usual one. Every price row carries its neighbours, so that the rows
    around an event are there once its day is found.
    """
    near = atm.filter(F.col("expiry_bucket") == "NEAR").select("ticker", F.col("pull_date").alias("date"), "iv_atm")
    w = Window.partitionBy("ticker").orderBy("date")
    prices = bar_facts.filter(F.col("close") > 0).select("ticker", F.col("trade_date").alias("date"), "close").join(near, ["ticker", "date"], "left")
    moves = prices.select(
        "ticker", "date", F.lag("date").over(w).alias("prev_date"),
        (F.col("close") / F.lag("close").over(w) - 1).alias("r"), (F.col("iv_atm") - F.lag("iv_atm").over(w)).alias("iv_change"),
    )
    usual = F.avg(F.abs("r")).over(Window.partitionBy("ticker"))
    row = F.struct("r", safe_div(F.abs("r"), F.col("usual")).alias("relative"), "iv_change")
    around = moves.withColumn("usual", usual).withColumn("row", row)
    beside = F.array(*[F.struct(F.lit(k).alias("day_offset"), F.lead("row", k).over(w).alias("row")) for k in range(-reach, reach + 1)])
    found = _event_days(around.select("ticker", "date", "prev_date", beside.alias("beside")), events)
    return found.select("event_type", F.inline("beside")).filter(F.col("row.r").isNotNull()).groupBy("event_type", "day_offset").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("row.r").alias("mean_return"),
        F.avg("row.relative").alias("mean_relative_move"),
        F.avg("row.iv_change").alias("mean_iv_change"),
    )
