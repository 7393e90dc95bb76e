"""The bars mart as a job: stored bars -> bar facts -> regime table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainmart.operators import indicators
from chainmart.sources.sinks import publish_table
from chainmart.sources.tables import TableSet
from chainmart.sources.workspace import work_dir


class BarsMart:
    """Bar facts and regime for one root folder; ``bars`` overrides the
    stored bar history (e.g. the table after a load)."""

    def __init__(self, spark: SparkSession, root: str, out_dir: str | None = None, bars: DataFrame | None = None):
        self.spark = spark
        self.tables = TableSet(spark, root)
        self.out = out_dir or work_dir(spark, "bars")
        self._bars = bars

    @property
    def bars(self) -> DataFrame:
        return self._bars if self._bars is not None else self.tables.bar_history

    @cached_property
    def facts(self) -> DataFrame:
        """Bar facts, replacing the stored bar fact table."""
        return publish_table(indicators.bar_facts(self.bars), f"{self.out}/bar_facts")

    @cached_property
    def regime(self) -> DataFrame:
        """Market regime, replacing the stored regime table."""
        return publish_table(indicators.market_regime(self.facts), f"{self.out}/market_regime")
