"""Numeric helpers with warehouse-wide semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round a double to `places` decimals, halves away from zero.

    The value is scaled by 10^places, rounded to a whole number and scaled
    back, all in double. Spark's ``round`` on a double rounds the shortest
    decimal form of the scaled value half-up, which is half away from zero.
    """
    scale = float(10**places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never an error)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal holding the given wall-clock time exactly.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it (a datetime literal would be read as local time).
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
