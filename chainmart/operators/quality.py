"""Data-quality checks. Each check returns its violating rows (empty means
pass), except freshness and reconciliation, which grade every row, and the
scorecard, which rolls the checks up to one status per control class.
Checks report every violation, never just the first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import safe_div, wall_clock
from chainmart.operators.serving import latest_rows

FACT_REQUIRED = (
    "pull_date", "ticker", "option_symbol", "expiry", "strike", "option_type", "spot", "dte",
    "gex_contribution", "series_type",
)
BAR_PRICES = ("open", "high", "low", "close")
# Event types the event list may carry, compared exactly.
ACCEPTED_EVENT_TYPES = ("FOMC", "NFP", "CPI", "EARNINGS", "GEOPOLITICAL", "BROKER")


def null_columns(cols: Sequence[str]) -> Column:
    """Names of the NULL columns among ``cols``, in list order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def check_not_null(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows with at least one NULL among ``cols``, with the NULL columns' names."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.filter(any_null).select(*keep, null_columns(cols).alias("null_columns"))


def check_unique(df: DataFrame, keys: Sequence[str], skip_null_keys: bool = False, extra: Sequence[Column] = ()) -> DataFrame:
    """Key values occurring on more than one row, with their row count and any
    ``extra`` aggregates."""
    if skip_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *extra).filter(F.col("row_count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Values of ``col`` outside ``values`` (compared exactly; NULL passes),
    with how many rows carry each."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL foreign keys of ``child`` with no parent row, counted per
    value. Values are reduced map-side before the anti-join."""
    return (
        child.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .join(parent.select(F.col(key).alias(col)).distinct(), col, "left_anti")
    )


def check_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive [lo, hi]; NULL passes."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (F.col(col) < lo)
    if hi is not None:
        cond = cond | (F.col(col) > hi)
    return df.filter(cond)


def facts_not_null_check(facts: DataFrame, cols: Sequence[str] = FACT_REQUIRED) -> DataFrame:
    return check_not_null(facts, cols, ["pull_date", "option_symbol"])


def bar_price_null_check(bar_facts: DataFrame) -> DataFrame:
    return check_not_null(bar_facts, BAR_PRICES, ["trade_date", "ticker"])


def chain_duplicate_keys(chain: DataFrame) -> DataFrame:
    """Raw (pull_date, option_symbol) keys stored more than once, with the
    number of distinct load times; NULL symbols are skipped."""
    named = chain.filter(F.col("option_symbol").isNotNull())
    return check_unique(named, ["pull_date", "option_symbol"], extra=[F.count_distinct("pull_ts_utc").alias("distinct_loads")])


def bar_duplicate_keys(bar_history: DataFrame) -> DataFrame:
    """Stored (trade_date, ticker) keys on more than one row, with the number
    of distinct non-NULL closes."""
    return check_unique(bar_history, ["trade_date", "ticker"], extra=[F.count_distinct("close").alias("distinct_closes")])


FACT_GRAIN = ("pull_date", "ticker", "expiry", "strike", "option_type")


def fact_grain_duplicates(facts: DataFrame) -> DataFrame:
    """Contracts with more than one fact row on a day, and their symbols: two
    symbols can decode to one contract, which would then be marked twice."""
    return check_unique(facts, FACT_GRAIN, extra=[F.array_sort(F.collect_list("option_symbol")).alias("option_symbols")])


def bar_plausibility_check(
    bar_facts: DataFrame, max_ratio: float = 5.0, bounds: dict[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Bars with a high below the low, a close more than ``max_ratio`` times the
    previous one or the reverse, or a close outside its ticker's ``bounds``
    (lowest and highest, inclusive). One row per violation; NULL passes."""

    def found(rows: DataFrame, name: str, value: str, other: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("check_name"), "trade_date", "ticker", F.col(value).alias("value"), other.alias("compared_with"))

    w = Window.partitionBy("ticker").orderBy("trade_date")
    priced = bar_facts.filter(F.col("close") > 0).withColumn("prev", F.lag("close").over(w))
    jumps = priced.filter((F.col("close") > max_ratio * F.col("prev")) | (F.col("prev") > max_ratio * F.col("close")))
    out = found(bar_facts.filter(F.col("high") < F.col("low")), "high_below_low", "high", F.col("low"))
    out = out.unionByName(found(jumps, "price_jump", "close", F.col("prev")))
    for ticker, (low, high) in (bounds or {}).items():
        broken = check_range(bar_facts.filter(F.col("ticker") == ticker), "close", low, high)
        out = out.unionByName(found(broken, "close_bounds", "close", F.when(F.col("close") < low, F.lit(float(low))).otherwise(F.lit(float(high)))))
    return out


ACCEPTED_LABELS = {
    "contract_facts": {"option_type": ("call", "put"), "series_type": ("MONTHLY", "LEAP", "WARRANT")},
    "gex_trend": {"gex_regime": ("POSITIVE_EXPANDING", "POSITIVE_STABLE", "NEGATIVE_EXPANDING", "NEGATIVE_STABLE", "NEUTRAL")},
    "gex_flip_alerts": {"alert_type": ("GEX_FLIP_POSITIVE", "GEX_FLIP_NEGATIVE", "NEGATIVE_GEX_WORSENING", "REGIME_CHANGE", "NO_ALERT")},
    "flow_pressure": {"flow_pressure_label": ("UNUSUAL_FLOW", "POSITION_BUILD", "TRADING_CHURN", "NORMAL")},
    "iv_percentile": {"expiry_bucket": ("NEAR", "MID", "FAR"), "iv_regime": ("IV_LOW", "IV_NORMAL", "IV_HIGH", "INSUFFICIENT_DATA")},
    "flow_summary": {"flow_signal": ("HIGH_ACTIVITY", "MODERATE_ACTIVITY", "NORMAL")},
    "market_regime": {"regime": ("STRONG_TREND", "TRENDING", "RANGING", "LOW_VOL_RANGE")},
}


def label_values_check(tables: dict[str, DataFrame], accepted: dict[str, dict[str, Sequence[str]]] = ACCEPTED_LABELS) -> DataFrame:
    """Rows per label value of each table, and whether the value is accepted (NULL is)."""
    out = None
    for name, labels in accepted.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), (F.col(c).isNull() | F.col(c).isin(*v)).alias("accepted")) for c, v in labels.items()])
        counts = tables[name].select(F.inline(pairs)).groupBy("column_name", "value", "accepted").agg(F.count(F.lit(1)).alias("row_count"))
        rows = counts.select(F.lit(name).alias("table_name"), "column_name", "value", "row_count", "accepted")
        out = rows if out is None else out.unionByName(rows)
    return out


def calendar_relationship_check(facts: DataFrame, bar_facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact pull dates and expiries and bar dates with no calendar row.

    Dates are counted map-side first, so only distinct dates meet the
    calendar.
    """
    def orphans(df: DataFrame, col: str, source: str) -> DataFrame:
        missing = check_relationship(df, col, calendar, "date_key")
        return missing.select(F.lit(source).alias("source"), F.col(col).alias("missing_date"), "row_count")

    return (
        orphans(facts, "pull_date", "contract_facts.pull_date")
        .unionByName(orphans(facts, "expiry", "contract_facts.expiry"))
        .unionByName(orphans(bar_facts, "trade_date", "bar_facts.trade_date"))
    )


def range_check(
    facts: DataFrame, iv: DataFrame, spot_lo: float = 5.0, spot_hi: float = 500.0, pct_lo: float = 0.0, pct_hi: float = 100.0
) -> DataFrame:
    """Fact spots outside [spot_lo, spot_hi] (one row per distinct day and
    spot) and IV percentiles outside [pct_lo, pct_hi]; NULL passes."""
    spot = F.col("spot")
    spots = (
        facts.filter((spot < spot_lo) | (spot > spot_hi))
        .select("pull_date", "ticker", "spot")
        .distinct()
        .select(
            F.lit("spot").alias("check_name"), "pull_date", "ticker",
            F.lit(None).cast("string").alias("expiry_bucket"), spot.alias("value"),
        )
    )
    p = F.col("iv_percentile_252d")
    pcts = iv.filter((p < pct_lo) | (p > pct_hi)).select(
        F.lit("iv_percentile").alias("check_name"), "pull_date", "ticker", "expiry_bucket", p.alias("value")
    )
    return spots.unionByName(pcts)


def check_row_count(df: DataFrame, by: Sequence[str], lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Groups whose row count lies outside the inclusive [lo, hi]. A group
    with no rows at all cannot be seen."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))
    return check_range(counts, "row_count", lo, hi)


def chain_row_count_check(chain: DataFrame, lo: int = 500, hi: int = 3000) -> DataFrame:
    """Ticker-days whose raw row count (repeats included) is outside [lo, hi]."""
    return check_row_count(chain, ["pull_date", "ticker"], lo, hi)


def check_null_rate(df: DataFrame, by: Sequence[str], cols: Sequence[str], max_rate: float = 0.05) -> DataFrame:
    """Groups where any of ``cols`` is NULL in more than ``max_rate`` of the
    rows, with the group's row count and each column's NULL share."""
    total = F.count(F.lit(1))
    r = df.groupBy(*by).agg(total.alias("total"), *[(F.count_if(F.col(c).isNull()) / total).alias(f"null_{c}_rate") for c in cols])
    worst = F.lit(False)
    for c in cols:
        worst = worst | (F.col(f"null_{c}_rate") > max_rate)
    return r.filter(worst)


def greek_null_rate_check(facts: DataFrame, max_rate: float = 0.05) -> DataFrame:
    """Ticker-days where gamma, delta or IV is NULL in more than ``max_rate``
    of the facts."""
    found = check_null_rate(facts, ["pull_date", "ticker"], ["gamma", "delta", "implied_vol"], max_rate)
    return found.withColumnRenamed("null_implied_vol_rate", "null_iv_rate")


def spot_consistency_check(facts: DataFrame) -> DataFrame:
    """Ticker-days whose facts carry more than one distinct spot."""
    return (
        facts.groupBy("pull_date", "ticker")
        .agg(
            F.count_distinct("spot").alias("spot_count"),
            F.min("spot").alias("min_spot"),
            F.max("spot").alias("max_spot"),
        )
        .filter(F.col("spot_count") > 1)
    )


def _as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def freshness_check(
    chain: DataFrame, bars: DataFrame, as_of, warn_hours: float = 26.0, error_hours: float = 48.0
) -> DataFrame:
    """Age in hours of each ticker's newest load in the raw chain and the
    stored bars at ``as_of``, graded pass, warn (> warn_hours) or error."""
    at = wall_clock(_as_timestamp(as_of))

    def newest(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("ticker").agg(F.max("pull_ts_utc").alias("latest_load")).select(
            F.lit(name).alias("table_name"), "ticker", "latest_load"
        )

    t = newest(chain, "chain_quotes").unionByName(newest(bars, "bar_history"))
    age = F.timestamp_diff("MICROSECOND", F.col("latest_load"), at).cast("double") / F.lit(3_600_000_000.0)
    return t.withColumn("age_hours", age).withColumn(
        "status",
        F.when(F.col("age_hours") > error_hours, F.lit("error"))
        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
        .otherwise(F.lit("pass")),
    )


def reconcile_metrics(snapshot: DataFrame, bar_facts: DataFrame, external: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare our max pain, put/call ratio and closes with outside values.

    One row per our non-NULL value. Outside values match on date, ticker and
    the exact metric name; a value misses when it is further than the rule's
    tolerance (absolute, or relative to the outside value). The reported
    outside value is the one farthest from ours; status is 'unavailable'
    without outside values, the rule's severity if any misses, else 'pass'.
    """
    ours = (
        snapshot.select(
            "pull_date", "ticker",
            F.stack(F.lit(2), F.lit("max_pain"), F.col("max_pain_strike"), F.lit("pc_ratio"), F.col("pc_ratio")).alias(
                "metric", "our_value"
            ),
        )
        .unionByName(
            bar_facts.select(
                F.col("trade_date").alias("pull_date"), "ticker", F.lit("close").alias("metric"),
                F.col("close").alias("our_value"),
            )
        )
        .filter(F.col("our_value").isNotNull())
    )
    outside = external.filter(F.col("value").isNotNull()).select(
        "pull_date", "ticker", "metric", F.col("value").alias("external_value")
    )
    r = rules.select("metric", "severity", "mode", "tolerance")
    diff = F.abs(F.col("our_value") - F.col("external_value"))
    limit = F.when(F.col("mode") == "relative", F.col("tolerance") * F.abs(F.col("external_value"))).otherwise(
        F.col("tolerance")
    )
    key = ["pull_date", "ticker", "metric"]
    joined = ours.join(outside, key, "left").join(r, "metric", "left").withColumn(
        "_miss", F.col("external_value").isNotNull() & (diff > limit)
    )
    g = joined.groupBy(*key, "our_value").agg(
        F.max(F.when(F.col("external_value").isNotNull(), F.struct(diff.alias("d"), F.col("external_value").alias("v")))).alias("_far"),
        F.bool_or(F.col("_miss")).alias("_any_miss"),
        F.max("severity").alias("_severity"),
    )
    return g.select(
        *key, "our_value",
        F.col("_far.v").alias("external_value"),
        F.col("_far.d").alias("abs_difference"),
        F.when(F.col("_far").isNull(), F.lit("unavailable"))
        .when(F.col("_any_miss"), F.col("_severity"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


def holiday_seed_check(holidays: DataFrame, events: DataFrame) -> DataFrame:
    """Violations in the holiday and event lists: required dates, unique
    holiday dates and accepted event types (NULL type passes)."""
    text = F.col("holiday_date").cast("string")
    null_holidays = holidays.filter(F.col("holiday_date").isNull()).select(
        F.lit("not_null").alias("check"), F.lit("holidays").alias("table_name"),
        text.alias("row_ref"), F.lit(None).cast("string").alias("detail"),
    )
    null_events = events.filter(F.col("event_date").isNull()).select(
        F.lit("not_null").alias("check"), F.lit("market_events").alias("table_name"),
        F.col("event_id").cast("string").alias("row_ref"), F.lit(None).cast("string").alias("detail"),
    )
    repeats = (
        holidays.filter(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit("unique").alias("check"), F.lit("holidays").alias("table_name"),
            text.alias("row_ref"), F.col("n").cast("string").alias("detail"),
        )
    )
    bad_types = events.filter(
        F.col("event_type").isNotNull() & ~F.col("event_type").isin(*ACCEPTED_EVENT_TYPES)
    ).select(
        F.lit("accepted_values").alias("check"), F.lit("market_events").alias("table_name"),
        F.col("event_id").cast("string").alias("row_ref"), F.col("event_type").alias("detail"),
    )
    return null_holidays.unionByName(null_events).unionByName(repeats).unionByName(bad_types)


def gex_zscore_check(
    daily_gex: DataFrame, days: int = 5, min_obs: int = 3, z: float = 3.0, latest_only: bool = True
) -> DataFrame:
    """Each ticker's latest net GEX (every day with ``latest_only=False``)
    when it lies more than ``z`` sample deviations from the mean of the
    prior ``days`` calendar days."""
    w = Window.partitionBy("ticker").orderBy(F.unix_date(F.col("pull_date"))).rangeBetween(-days, -1)
    s = daily_gex.select(
        "pull_date", "ticker", "net_gex",
        F.count("net_gex").over(w).alias("prior_count"),
        F.avg("net_gex").over(w).alias("prior_mean"),
        F.stddev_samp("net_gex").over(w).alias("prior_stddev"),
    )
    if latest_only:
        s = latest_rows(s)
    s = s.withColumn(
        "z_score", safe_div(F.abs(F.col("net_gex") - F.col("prior_mean")), F.col("prior_stddev"))
    )
    return s.filter(
        (F.col("prior_count") >= min_obs) & (F.col("prior_stddev") > 0) & (F.col("z_score") > z)
    ).select("pull_date", "ticker", "net_gex", "prior_count", "prior_mean", "prior_stddev", "z_score")


SCORECARD_CLASSES = (
    "primary_key", "duplicates", "foreign_key", "volume", "ranges", "null_rate", "freshness", "reconciliation",
)


def quality_scorecard(
    chain_dups: DataFrame,
    bar_dups: DataFrame,
    relationships: DataFrame,
    row_counts: DataFrame,
    ranges: DataFrame,
    null_rates: DataFrame,
    not_nulls: DataFrame,
    freshness: DataFrame,
    reconciliation: DataFrame,
) -> DataFrame:
    """One status per control class from the checks' violation rows.

    Each check is reduced to a one-row count by its own aggregate and the
    counts are unioned, so nothing is collected to the driver. A class passes
    at zero violations; freshness warns when every stale row is only 'warn',
    reconciliation misses warn, anything else fails.
    """

    def count(name: str, df: DataFrame, warn_only: Column | None = None) -> DataFrame:
        agg = [F.count(F.lit(1)).alias("violation_count")]
        agg.append((F.bool_and(warn_only) if warn_only is not None else F.lit(False)).alias("_warn"))
        return df.agg(*agg).select(F.lit(name).alias("control_class"), "violation_count", "_warn")

    stale = freshness.filter(F.col("status") != "pass")
    missed = reconciliation.filter(~F.col("status").isin("pass", "unavailable"))
    parts = [
        count("primary_key", chain_dups),
        count("duplicates", bar_dups),
        count("foreign_key", relationships),
        count("volume", row_counts),
        count("ranges", ranges),
        count("null_rate", null_rates.select(F.lit(1).alias("x")).unionByName(not_nulls.select(F.lit(1).alias("x")))),
        count("freshness", stale, F.col("status") == "warn"),
        count("reconciliation", missed, F.lit(True)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    n = F.col("violation_count")
    return out.select(
        "control_class",
        n.cast("bigint").alias("violation_count"),
        F.when(n == 0, F.lit("pass")).when(F.coalesce(F.col("_warn"), F.lit(False)), F.lit("warn")).otherwise(F.lit("fail")).alias("status"),
    )


def quote_consistency_check(facts: DataFrame) -> DataFrame:
    """Quotes that cannot all be right, one row per contract and violation.

    'crossed': the bid is above the ask. 'below_intrinsic': the ask is more than a cent
    below what exercising would bring. 'strike_order': the bid is above the lowest ask
    of a contract worth at least as much, which is a call of a lower or a put of a
    higher strike with the same expiry. Prices of 0 or less don't count.
    """
    call = F.col("option_type") == "call"
    quotes = facts.filter(F.col("option_type").isNotNull()).select(
        "pull_date", "ticker", "option_symbol", "expiry", "option_type", "spot",
        *[F.when(F.col(c) > 0, F.col(c)).alias(c) for c in ("bid", "ask")],
        F.when(call, F.col("strike")).otherwise(-F.col("strike")).alias("worth"),
        F.when(call, F.col("spot") - F.col("strike")).otherwise(F.col("strike") - F.col("spot")).alias("intrinsic"),
    )
    series = Window.partitionBy("pull_date", "ticker", "expiry", "option_type")
    ranked = quotes.withColumn("step", F.dense_rank().over(series.orderBy("worth")))
    better = F.min("ask").over(series.orderBy("step").rangeBetween(Window.unboundedPreceding, -1))

    def violation(name, broken, value, compared):
        return F.when(broken, F.struct(F.lit(name).alias("check_name"), F.col(value).alias("value"), F.col(compared).alias("compared_with")))

    found = F.array_compact(F.array(
        violation("crossed", F.col("bid") > F.col("ask"), "bid", "ask"),
        violation("below_intrinsic", (F.col("spot") > 0) & (F.round(F.col("intrinsic") - F.col("ask"), 6) > 0.01), "ask", "intrinsic"),
        violation("strike_order", F.col("bid") > F.col("better"), "bid", "better"),
    ))
    rows = ranked.withColumn("better", better).select("pull_date", "ticker", "option_symbol", F.inline(found))
    return rows.select("check_name", "pull_date", "ticker", "option_symbol", "value", "compared_with")
