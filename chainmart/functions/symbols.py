"""OCC-style option symbol decoding as Spark expressions.

A symbol is the underlying root, then yyMMdd expiry, a side letter and the
strike in thousandths as eight digits, e.g. ``ABC260619C00020500``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A plain number, with optional spaces around it, sign, point and exponent.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decode_option_symbol(symbol: Column, ticker: Column) -> tuple[Column, Column, Column]:
    """Return (expiry, option_type, strike) columns for a symbol and its ticker.

    The root is taken to be as long as the ticker, so a symbol must have
    length(ticker) + 15 characters; any other length gives three NULLs. Each
    part then fails on its own: an impossible date nulls only the expiry, a
    side other than upper-case C or P nulls only the type, and a strike that
    is not a number nulls only the strike. Root characters are not compared
    with the ticker.
    """
    n = F.length(ticker)
    well_formed = F.length(symbol) == n + F.lit(15)
    ymd = symbol.substr(n + F.lit(1), F.lit(6))
    side = symbol.substr(n + F.lit(7), F.lit(1))
    digits = symbol.substr(n + F.lit(8), F.lit(8))
    expiry = F.when(
        well_formed & ymd.rlike("^[0-9]{6}$"),
        F.try_to_date(F.concat(F.lit("20"), ymd), "yyyyMMdd"),
    )
    option_type = F.when(well_formed, F.when(side == "C", F.lit("call")).when(side == "P", F.lit("put")))
    strike = F.when(well_formed & digits.rlike(NUMBER), digits.try_cast("double") / F.lit(1000.0))
    return expiry, option_type, strike
