"""Trading calendar, its role-playing join and calendar-driven queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2027-12-31"
# Event types that set a calendar flag, compared exactly (case and spaces count).
EVENT_FLAGS = {"has_fomc": "FOMC", "has_nfp": "NFP", "has_cpi": "CPI", "has_earnings": "EARNINGS"}

CALENDAR_COLUMNS = (
    "date_key", "dow", "is_trading_day", "is_holiday", "is_early_close", "holiday_name", "has_fomc",
    "has_nfp", "has_cpi", "has_earnings", "week_of_year", "month", "quarter", "year",
)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_spine(spark, start, end) -> DataFrame:
    """One row per date in [start, end], generated in parallel from a range."""
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    if days < 1:
        raise ValueError(f"the calendar ends on {last}, before it starts on {first}")
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_key"))


def calendar_event_flags(calendar: DataFrame, events: DataFrame, flags: dict[str, str] = EVENT_FLAGS) -> DataFrame:
    """Add one boolean per event kind: true when some event on the date has
    exactly that type, false (never NULL) otherwise. Events are collapsed to
    one row per date before the join."""
    ev = events.groupBy(F.col("event_date").alias("date_key")).agg(
        *[F.bool_or(F.col("event_type") == kind).alias(flag) for flag, kind in flags.items()]
    )
    return calendar.join(ev, "date_key", "left").withColumns(
        {flag: F.coalesce(F.col(flag), F.lit(False)) for flag in flags}
    )


def trading_calendar(holidays: DataFrame, events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per date: Monday-based weekday (0-6), ISO week, month, quarter,
    year, holiday and early-close flags and event flags.

    A date is a trading day on a weekday that is not a holiday, or is an
    early close (a holiday on which the market still trades). Holidays match
    on date only; repeated rows act once; the name is the smallest non-NULL.
    """
    spark = holidays.sparkSession
    hol = (
        holidays.filter(F.col("holiday_date").isNotNull())
        .groupBy(F.col("holiday_date").alias("date_key"))
        .agg(
            F.bool_or(F.coalesce(F.col("early_close"), F.lit(False))).alias("is_early_close"),
            F.min("holiday_name").alias("holiday_name"),
        )
        .withColumn("is_holiday", F.lit(True))
    )
    d = F.col("date_key")
    cal = calendar_event_flags(date_spine(spark, start, end).join(hol, "date_key", "left"), events)
    cal = cal.withColumns(
        {
            "dow": ((F.dayofweek(d) + 5) % 7).cast("int"),
            "is_holiday": F.coalesce(F.col("is_holiday"), F.lit(False)),
            "is_early_close": F.coalesce(F.col("is_early_close"), F.lit(False)),
            "week_of_year": F.weekofyear(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
            "year": F.year(d),
        }
    )
    cal = cal.withColumn("is_trading_day", (F.col("dow") < 5) & (~F.col("is_holiday") | F.col("is_early_close")))
    return cal.select(*CALENDAR_COLUMNS)


def calendar_role_join(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach calendar attributes twice: as pull date and as expiry date.

    Dates outside the calendar keep their fact row with NULL attributes.
    """
    pull = calendar.select(
        F.col("date_key").alias("pull_date"),
        F.col("dow").alias("pull_dow"),
        F.col("is_trading_day").alias("pull_is_trading_day"),
        *[F.col(flag).alias(f"pull_{flag}") for flag in EVENT_FLAGS],
    )
    expiry = calendar.select(
        F.col("date_key").alias("expiry"),
        F.col("dow").alias("expiry_dow"),
        F.col("is_trading_day").alias("expiry_is_trading_day"),
        F.col("is_holiday").alias("expiry_is_holiday"),
    )
    return (
        facts.select("pull_date", "ticker", "option_symbol", "expiry")
        .join(pull, "pull_date", "left")
        .join(expiry, "expiry", "left")
        .select(
            "pull_date", "ticker", "option_symbol", "expiry", "pull_dow", "pull_is_trading_day",
            "pull_has_fomc", "pull_has_nfp", "pull_has_cpi", "pull_has_earnings", "expiry_dow",
            "expiry_is_trading_day", "expiry_is_holiday",
        )
    )


def upcoming_events(events: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Events dated in [as_of, as_of + days], ordered by date then id."""
    start = F.lit(_as_date(as_of))
    return (
        events.filter((F.col("event_date") >= start) & (F.col("event_date") <= F.date_add(start, days)))
        .select("event_id", "event_date", "event_type", "event_name", "impact", "ticker")
        .orderBy("event_date", "event_id")
    )


def missing_pull_days(chain: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading days strictly between a ticker's first and last pull with no
    pull of that ticker.

    Each ticker's span is expanded to its dates (bounded by the calendar),
    matched to the calendar's trading days, and anti-joined with
    the distinct (ticker, pull_date) pairs, which are pre-aggregated map-side.
    """
    pulled = chain.select("ticker", "pull_date").distinct()
    spans = pulled.groupBy("ticker").agg(F.min("pull_date").alias("_first"), F.max("pull_date").alias("_last"))
    lo = F.date_add(F.col("_first"), 1)
    hi = F.date_sub(F.col("_last"), 1)
    inner = spans.select(
        "ticker",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))).alias("missing_date"),
    )
    trading = calendar.filter(F.col("is_trading_day")).select(F.col("date_key").alias("missing_date"))
    return (
        inner.join(trading, "missing_date")
        .join(pulled.withColumnRenamed("pull_date", "missing_date"), ["ticker", "missing_date"], "left_anti")
        .select("ticker", "missing_date")
    )
