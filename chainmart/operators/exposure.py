"""Daily exposure summaries: strike GEX, max pain, put/call ratio, top open
interest and the one-row-per-day snapshot.

All of them are built from ``strike_cells``: one aggregate of the facts to
(day, ticker, expiry, strike). Facts are read and shuffled once; every later
step works on that much smaller table, whose rows per day are bounded by the
width of one day's chain rather than by the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmart.functions import round_half_away, safe_div

DAY = ("pull_date", "ticker")
CELL = ("pull_date", "ticker", "expiry", "strike")


def strike_cells(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per (pull_date, ticker, expiry, strike).

    Carries dte and series_type (constant within a cell), per-side open
    interest and dollar gamma, the row count, the mean IV, the cell's rank
    within its day by absolute net GEX (ties: strike, then expiry) and the day's
    earliest expiry. Every aggregate has a fixed-width buffer, so Spark
    hash-aggregates map-side.
    """
    is_call = F.col("option_type") == "call"
    is_put = F.col("option_type") == "put"
    cells = facts.groupBy(*CELL, "dte", "series_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(F.when(is_call, F.col("open_interest"))), F.lit(0)).cast("bigint").alias("call_oi"),
        F.coalesce(F.sum(F.when(is_put, F.col("open_interest"))), F.lit(0)).cast("bigint").alias("put_oi"),
        F.sum("open_interest").cast("bigint").alias("total_oi"),
        F.coalesce(F.sum(F.when(is_call, F.col("gex_contribution"))), F.lit(0.0)).alias("call_gex"),
        F.coalesce(F.sum(F.when(is_put, F.col("gex_contribution"))), F.lit(0.0)).alias("put_gex"),
        F.sum("gex_contribution").alias("net_gex"),
        F.avg("implied_vol").alias("avg_iv"),
    )
    day = Window.partitionBy(*DAY)
    by_gex = day.orderBy(F.abs(F.col("net_gex")).desc(), F.col("strike"), F.col("expiry"))
    return cells.withColumns({"gex_rank": F.row_number().over(by_gex), "first_expiry": F.min("expiry").over(day)})


def strike_gex_from_cells(cells: DataFrame) -> DataFrame:
    """Per cell: call, put and net GEX, open interest, mean IV and the GEX rank."""
    return cells.select(
        "pull_date", "ticker", "strike", "expiry", "dte", "series_type", "call_gex", "put_gex",
        "net_gex", "total_oi", "avg_iv", "gex_rank",
    )


def strike_gex(facts: DataFrame) -> DataFrame:
    """Strike-level gamma exposure per day (see ``strike_gex_from_cells``)."""
    return strike_gex_from_cells(strike_cells(facts))


def gex_by_expiry_from_cells(cells: DataFrame) -> DataFrame:
    """Per day and expiry: call, put and net GEX, open interest and the
    expiry's share of the day's absolute net GEX (the term structure of
    dealer gamma between the strike and day views)."""
    e = cells.groupBy(*DAY, "expiry", "dte", "series_type").agg(
        F.sum("call_gex").alias("call_gex"),
        F.sum("put_gex").alias("put_gex"),
        F.sum("net_gex").alias("net_gex"),
        F.sum("total_oi").alias("total_oi"),
    )
    day_abs = Window.partitionBy(*DAY)
    return e.withColumn(
        "abs_gex_share", safe_div(F.abs(F.col("net_gex")), F.sum(F.abs(F.col("net_gex"))).over(day_abs))
    ).select("pull_date", "ticker", "expiry", "dte", "series_type", "call_gex", "put_gex", "net_gex", "total_oi", "abs_gex_share")


def daily_net_gex(strike_gex_rows: DataFrame) -> DataFrame:
    """Per day: total net GEX and the strike of the rank-1 (strike, expiry) cell."""
    return strike_gex_rows.groupBy(*DAY).agg(
        F.sum("net_gex").alias("net_gex"),
        F.max(F.when(F.col("gex_rank") == 1, F.col("strike"))).alias("top_gex_strike"),
    )


def pain_curve_from_cells(cells: DataFrame, weighted: bool = True) -> DataFrame:
    """Option-holder pain at every listed strike K of every day and expiry.

    raw(K) = sum over calls below K of (K - k) * OI + sum over puts above K of
    (k - K) * OI, computed with running sums instead of a pairwise self-join:
    raw(K) = K*C(<K) - KC(<K) + KP(>K) - K*P(>K), where a sum above K is the
    expiry's total less the sum up to K. Sums run on exact decimals of the
    strike, so ties between strikes are exact. With ``weighted`` the
    pain is multiplied by the number of fact rows at K (a strike listed as
    both call and put counts twice), otherwise each strike counts once.
    """
    k = F.col("strike").cast("decimal(18,3)")
    per_strike = cells.groupBy("pull_date", "ticker", "expiry", "strike").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("call_oi").alias("c"),
        F.sum("put_oi").alias("p"),
    )
    every = Window.partitionBy("pull_date", "ticker", "expiry")
    up_to = every.orderBy("strike").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c, p = F.col("c"), F.col("p")
    c_below = F.sum(c).over(up_to) - c
    ck_below = F.sum(c * k).over(up_to) - c * k
    p_above = F.sum(p).over(every) - F.sum(p).over(up_to)
    pk_above = F.sum(p * k).over(every) - F.sum(p * k).over(up_to)
    raw = k * c_below - ck_below + pk_above - k * p_above
    weight = F.col("row_count") if weighted else F.lit(1)
    return per_strike.select(
        "pull_date", "ticker", "expiry", "strike", "row_count",
        (raw * weight * F.lit(100)).cast("double").alias("pain"),
    )


def pain_curve(facts: DataFrame, distinct_strikes: bool = False) -> DataFrame:
    """Pain at every strike; weighted by row count unless ``distinct_strikes``."""
    return pain_curve_from_cells(strike_cells(facts), weighted=not distinct_strikes)


def max_pain_by_expiry(curve: DataFrame) -> DataFrame:
    """Per day and expiry: the strike with least pain (ties: smaller strike)."""
    best = F.min(F.struct("pain", "strike"))
    return curve.groupBy("pull_date", "ticker", "expiry").agg(best.alias("_b")).select(
        "pull_date", "ticker", "expiry",
        F.col("_b.strike").alias("max_pain_strike"),
        F.col("_b.pain").alias("min_pain"),
    )


def max_pain_textbook_from_cells(cells: DataFrame) -> DataFrame:
    """Max pain per day and expiry with each distinct strike counted once."""
    return max_pain_by_expiry(pain_curve_from_cells(cells, weighted=False))


def max_pain_nearest(by_expiry: DataFrame) -> DataFrame:
    """Per day: max pain of the earliest expiry that survived the fact filter."""
    return by_expiry.groupBy(*DAY).agg(F.min(F.struct("expiry", "max_pain_strike")).alias("_n")).select(
        "pull_date", "ticker", F.col("_n.expiry").alias("expiry"), F.col("_n.max_pain_strike").alias("max_pain_strike")
    )


def put_call_ratio_from_cells(cells: DataFrame) -> DataFrame:
    """Per day: put OI / call OI, unrounded, NULL when call OI is 0."""
    return (
        cells.groupBy(*DAY)
        .agg(F.sum("call_oi").alias("call_oi"), F.sum("put_oi").alias("put_oi"))
        .withColumn("pc_ratio", safe_div(F.col("put_oi"), F.col("call_oi")))
    )


def top_oi_strikes_from_cells(cells: DataFrame, k: int = 3) -> DataFrame:
    """Per day: the k strikes with most OI over all expiries and sides
    (ties: smaller strike), pivoted to top_oi_strike_1..k."""
    by_strike = cells.groupBy(*DAY, "strike").agg(F.sum("total_oi").alias("oi"))
    w = Window.partitionBy(*DAY).orderBy(F.col("oi").desc(), F.col("strike"))
    ranked = by_strike.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return ranked.groupBy(*DAY).agg(
        *[F.max(F.when(F.col("_r") == i, F.col("strike"))).alias(f"top_oi_strike_{i}") for i in range(1, k + 1)]
    )


def day_spot(facts: DataFrame) -> DataFrame:
    """Per day: the spot of the latest-loaded fact row (largest on a tie).

    A hash aggregate leaves one row per load, so the struct maximum does not
    sort every fact row.
    """
    loads = facts.dropna(subset=[*DAY, "pull_ts_utc"]).groupBy(*DAY, "pull_ts_utc").agg(F.max("spot").alias("spot"))
    return loads.groupBy(*DAY).agg(F.max(F.struct("pull_ts_utc", "spot")).alias("_last")).select(*DAY, "_last.spot")


SNAPSHOT_COLUMNS = (
    "pull_date", "ticker", "spot", "max_pain_strike", "max_pain_convergence_pct", "net_gex",
    "top_gex_strike", "pc_ratio", "top_oi_strike_1", "top_oi_strike_2", "top_oi_strike_3",
)


def daily_snapshot_from_cells(facts: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per ticker-day: spot, nearest-expiry max pain and its distance
    from spot (2 dp), net GEX, top GEX strike, put/call ratio and top OI
    strikes. Every input is aggregated by (pull_date, ticker), so the joins
    line up on that key. Pain is worked out for the nearest expiry alone."""
    gex = daily_net_gex(strike_gex_from_cells(cells))
    nearest = max_pain_nearest(max_pain_by_expiry(pain_curve_from_cells(cells.filter("expiry = first_expiry")))).drop("expiry")
    pcr = put_call_ratio_from_cells(cells).select(*DAY, "pc_ratio")
    top = top_oi_strikes_from_cells(cells)
    snap = (
        day_spot(facts)
        .join(nearest, list(DAY), "left")
        .join(gex, list(DAY), "left")
        .join(pcr, list(DAY), "left")
        .join(top, list(DAY), "left")
    )
    pct = F.when(
        (F.col("spot") != 0) & F.col("max_pain_strike").isNotNull(),
        round_half_away(F.abs(F.col("spot") - F.col("max_pain_strike")) / F.col("spot") * F.lit(100), 2),
    )
    return snap.withColumn("max_pain_convergence_pct", pct).select(*SNAPSHOT_COLUMNS)


def daily_snapshot(facts: DataFrame) -> DataFrame:
    """Daily snapshot straight from facts (see ``daily_snapshot_from_cells``)."""
    return daily_snapshot_from_cells(facts, strike_cells(facts))
