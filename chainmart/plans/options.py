"""The options mart as a job: raw chain -> facts -> summaries -> dashboard.

``OptionsMart`` builds each table at most once per job. The daily snapshot, the
GEX trend and the IV percentile table are written to the job's folder and read
back. Jobs that read the facts several times store them too; a query that reads
them once computes them within its own plan and writes nothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmart.operators import calendar as cal
from chainmart.operators import contracts, exposure, positions, quality, serving, signals
from chainmart.sources.sinks import publish_table
from chainmart.sources.tables import TableSet
from chainmart.sources.workspace import work_dir

DAYS = 250
"""Dates that a chain history has at least, more or less: a year of trading."""


class OptionsMart:
    """Tables of the options mart for one root folder of stored tables.

    ``chain`` overrides the stored raw chain (e.g. the table after a load);
    ``store_facts`` is for jobs that read the facts several times, ``dated_facts``
    for those that leave them behind as a table. ``store_cells``, which follows
    ``store_facts`` by default, is for jobs that build several summaries.
    """

    def __init__(
        self, spark: SparkSession, root: str, out_dir: str | None = None, chain: DataFrame | None = None,
        store_facts: bool = False, dated_facts: bool = False, store_cells: bool | None = None,
    ):
        self.spark = spark
        self.tables = TableSet(spark, root)
        self.store_facts = store_facts
        self.dated_facts = dated_facts
        self.store_cells = store_facts if store_cells is None else store_cells
        self._out = out_dir
        self._chain = chain

    @cached_property
    def out(self) -> str:
        return self._out or work_dir(self.spark, "options")

    def _path(self, name: str) -> str:
        return f"{self.out}/{name}"

    @property
    def chain(self) -> DataFrame:
        return self._chain if self._chain is not None else self.tables.chain_quotes

    @cached_property
    def facts(self) -> DataFrame:
        """Contract facts; stored if the job asked for it.

        Only a table that outlives the job gets a folder per date, which costs more
        than the job's own reads gain from it.
        """
        if not (self.store_facts and self.dated_facts):
            facts = contracts.contract_facts(self.chain, self.tables.positions)
            return publish_table(facts, self._path("contract_facts")) if self.store_facts else facts
        return publish_table(self.placed_facts(), self._path("contract_facts"), partition_by=["pull_date"], placed=True)

    def placed_facts(self) -> DataFrame:
        """Contract facts, each built in the task that writes its date.

        So raw rows are sent once, both to find the latest load of a key and to
        write it. Where there are more tasks than dates, several share one.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        share = F.pmod(F.xxhash64("option_symbol"), F.lit(tasks // DAYS + 1))
        chain = self.chain.withColumn("_share", share).repartition(tasks, "pull_date", "_share")
        return contracts.contract_facts(chain, self.tables.positions, key=("pull_date", "_share", "option_symbol"))

    @cached_property
    def latest_facts(self) -> DataFrame:
        """Facts of each ticker's latest day."""
        return serving.latest_rows(self.facts)

    @cached_property
    def facts_by_day(self) -> DataFrame:
        """Facts hash-partitioned by (pull_date, ticker). Every summary below
        is keyed by that pair or a superset of it, so this one shuffle serves
        all their aggregates, windows and joins; a partition holds one day of
        one ticker's chain, whatever the history length."""
        return self.facts.repartition("pull_date", "ticker")

    @cached_property
    def cells(self) -> DataFrame:
        """Strike cells; stored if the job asked for it, so that the summaries
        built from them do not aggregate the facts again each."""
        cells = exposure.strike_cells(self.facts_by_day)
        return publish_table(cells, self._path("strike_cells")) if self.store_cells else cells

    @cached_property
    def strike_gex(self) -> DataFrame:
        return exposure.strike_gex_from_cells(self.cells)

    @cached_property
    def daily_net_gex(self) -> DataFrame:
        return exposure.daily_net_gex(self.strike_gex)

    @cached_property
    def pain_curve(self) -> DataFrame:
        return exposure.pain_curve_from_cells(self.cells)

    @cached_property
    def max_pain_by_expiry(self) -> DataFrame:
        return exposure.max_pain_by_expiry(self.pain_curve)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Daily snapshot, written."""
        return publish_table(exposure.daily_snapshot_from_cells(self.facts, self.cells), self._path("daily_snapshot"))

    @cached_property
    def trend(self) -> DataFrame:
        """GEX trend, written."""
        return publish_table(signals.gex_trend(self.snapshot), self._path("gex_trend"))

    @cached_property
    def alerts(self) -> DataFrame:
        return signals.gex_flip_alerts(self.trend)

    @cached_property
    def atm_iv(self) -> DataFrame:
        return signals.atm_iv(self.facts)

    @cached_property
    def iv(self) -> DataFrame:
        """IV percentile table, written."""
        return publish_table(signals.iv_percentile(self.atm_iv), self._path("iv_percentile"))

    @cached_property
    def flow(self) -> DataFrame:
        return signals.flow_pressure(self.facts)

    @cached_property
    def flow_summary(self) -> DataFrame:
        return signals.flow_summary(self.flow)

    @cached_property
    def monitor(self) -> DataFrame:
        return positions.position_monitor(self.tables.positions, self.snapshot, self.iv)

    @cached_property
    def mtm(self) -> DataFrame:
        return positions.position_mtm(self.facts, self.tables.positions)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return positions.position_lifecycle(self.monitor)

    @cached_property
    def dashboard(self) -> DataFrame:
        return serving.dashboard(
            self.snapshot, self.trend, self.alerts, self.monitor, self.mtm, self.flow_summary, self.lifecycle,
            self.calendar,
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.trading_calendar(self.tables.holidays, self.tables.market_events)

    def publish_all(self) -> DataFrame:
        """Write every summary and the dashboard; return the stored dashboard.

        Each summary is read back, so later ones build on the stored copy.
        """
        for name in ("strike_gex", "flow", "flow_summary", "alerts", "monitor", "mtm", "lifecycle"):
            setattr(self, name, publish_table(getattr(self, name), self._path(name)))
        return publish_table(self.dashboard, self._path("dashboard"))


def latest_date(df: DataFrame, col: str):
    """The greatest value of one date/time column (a single-row aggregate)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def quality_checks(mart: OptionsMart, bar_facts: DataFrame, as_of) -> dict[str, DataFrame]:
    """All options-side checks, keyed by name."""
    t = mart.tables
    return {
        "chain_duplicate_keys": quality.chain_duplicate_keys(mart.chain),
        "bar_duplicate_keys": quality.bar_duplicate_keys(t.bar_history),
        "calendar_relationship_check": quality.calendar_relationship_check(mart.facts, bar_facts, mart.calendar),
        "chain_row_count_check": quality.chain_row_count_check(mart.chain),
        "range_check": quality.range_check(mart.facts, mart.iv),
        "greek_null_rate_check": quality.greek_null_rate_check(mart.facts),
        "facts_not_null_check": quality.facts_not_null_check(mart.facts),
        "freshness_check": quality.freshness_check(mart.chain, t.bar_history, as_of),
        "reconcile_metrics": quality.reconcile_metrics(mart.snapshot, bar_facts, t.external_metrics, t.recon_rules),
    }


def scorecard(checks: dict[str, DataFrame]) -> DataFrame:
    return quality.quality_scorecard(
        checks["chain_duplicate_keys"],
        checks["bar_duplicate_keys"],
        checks["calendar_relationship_check"],
        checks["chain_row_count_check"],
        checks["range_check"],
        checks["greek_null_rate_check"],
        checks["facts_not_null_check"],
        checks["freshness_check"],
        checks["reconcile_metrics"],
    )
