"""Reference lists kept as headed CSV files (holidays, market events).

Dates are written yyyy-MM-dd and flags true or false. An empty field is NULL and
"" an empty text; quoted texts may hold commas, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chainmart.operators.calendar import trading_calendar
from chainmart.sources.schemas import HOLIDAYS, MARKET_EVENTS
from chainmart.sources.sinks import publish_table

EVENT_LIST = StructType([MARKET_EVENTS[c] for c in ("event_date", "event_type", "event_name", "impact", "source")])
UNREAD = "unread_line"
NO_TEXT = "\ufffe"
"""Stands for an empty field while a file is read. It is no character, so no text consists of it."""
CSV = {
    "header": "true", "dateFormat": "yyyy-MM-dd", "multiLine": "true", "lineSep": "\n", "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def seed_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a list with its declared schema. Rows that do not fit it fail the
    read instead of turning into NULLs silently."""
    return spark.read.schema(schema).options(**CSV, nullValue=NO_TEXT, mode="FAILFAST").csv(path)


def seed_split(spark: SparkSession, path: str, schema: StructType, out: str) -> DataFrame:
    """Rows of a list that fit its schema; lines that do not are stored whole at ``out``/rejected.

    All columns are parsed and stored once, since Spark does not notice a bad value in
    a column that nobody asks for.
    """
    marked = StructType([*schema, StructField(UNREAD, StringType())])
    read = spark.read.schema(marked).options(**CSV, nullValue=NO_TEXT, mode="PERMISSIVE", columnNameOfCorruptRecord=UNREAD).csv(path)
    lines = publish_table(read, f"{out}/lines")
    publish_table(lines.filter(F.col(UNREAD).isNotNull()).select(UNREAD), f"{out}/rejected")
    return lines.filter(F.col(UNREAD).isNull()).drop(UNREAD)


def calendar_from_lists(spark: SparkSession, holidays: str, events: str, out: str) -> DataFrame:
    """The trading calendar from the CSV lists at ``holidays`` and ``events``, written below ``out``."""
    lists = seed_split(spark, holidays, HOLIDAYS, f"{out}/holidays"), seed_split(spark, events, EVENT_LIST, f"{out}/events")
    return publish_table(trading_calendar(*lists), f"{out}/trading_calendar")
