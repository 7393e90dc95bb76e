"""Explicit schemas of the stored and landed tables.

Reading with a declared schema keeps a malformed file from silently changing
column types downstream and lets Spark skip footer-based schema merging.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec: str) -> list[StructField]:
    kinds = {
        "date": DateType(),
        "ts": TimestampNTZType(),
        "string": StringType(),
        "double": DoubleType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "boolean": BooleanType(),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(StructField(name, kinds[kind], True))
    return out


CHAIN_QUOTES = StructType(
    _fields(
        "pull_date date, ticker string, provider string, pull_ts_utc ts, option_symbol string, "
        "bid double, bid_size int, ask double, ask_size int, iv double, open_interest int, "
        "volume int, delta double, gamma double, theta double, vega double, rho double, "
        "theo double, change double, opt_open double, opt_high double, opt_low double, "
        "tick string, last_trade_price double, last_trade_time string, percent_change double, "
        "prev_day_close double, underlying_close double, feed_timestamp string"
    )
)

CHAIN_OPTION_ELEMENT = StructType(
    _fields(
        "option string, bid double, bid_size double, ask double, ask_size double, iv double, "
        "open_interest double, volume double, delta double, gamma double, theta double, "
        "vega double, rho double, theo double, change double, open double, high double, "
        "low double, tick string, last_trade_price double, last_trade_time string, "
        "percent_change double, prev_day_close double"
    )
)

CHAIN_DOCS = StructType(
    _fields("landing_id bigint, pull_date date, ticker string, provider string, pull_ts_utc ts, timestamp string")
    + [
        StructField(
            "data",
            StructType(
                [
                    StructField("close", DoubleType(), True),
                    StructField("options", ArrayType(CHAIN_OPTION_ELEMENT, True), True),
                ]
            ),
            True,
        )
    ]
)

BAR_HISTORY = StructType(
    _fields(
        "trade_date date, ticker string, provider string, source_symbol string, open double, "
        "high double, low double, close double, volume bigint, pull_ts_utc ts"
    )
)

BAR_FEED = StructType(
    _fields(
        "ticker string, source_symbol string, Date ts, Open double, High double, Low double, "
        "Close double, Volume bigint"
    )
)

HOLIDAYS = StructType(_fields("holiday_date date, exchange string, holiday_name string, early_close boolean"))

MARKET_EVENTS = StructType(
    _fields(
        "event_id bigint, event_date date, event_type string, event_name string, impact string, "
        "source string, ticker string"
    )
)

POSITIONS = StructType(
    _fields(
        "position_id string, ticker string, warrant_strike double, warrant_expiry date, "
        "warrant_qty int, share_qty int"
    )
)

RECON_RULES = StructType(_fields("metric string, source string, severity string, mode string, tolerance double"))

EXTERNAL_METRICS = StructType(
    _fields("pull_date date, ticker string, metric string, value double, source string")
)

TABLE_SCHEMAS = {
    "chain_quotes": CHAIN_QUOTES,
    "chain_docs": CHAIN_DOCS,
    "bar_history": BAR_HISTORY,
    "bar_feed": BAR_FEED,
    "holidays": HOLIDAYS,
    "market_events": MARKET_EVENTS,
    "positions": POSITIONS,
    "recon_rules": RECON_RULES,
    "external_metrics": EXTERNAL_METRICS,
}
