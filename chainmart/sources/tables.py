"""Readers for the mart's stored tables under one root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainmart.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (Parquet)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class TableSet:
    """Lazily opened tables of one root folder; each is read at most once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @cached_property
    def chain_quotes(self) -> DataFrame:
        return read_table(self.spark, self.root, "chain_quotes")

    @cached_property
    def chain_docs(self) -> DataFrame:
        return read_table(self.spark, self.root, "chain_docs")

    @cached_property
    def bar_history(self) -> DataFrame:
        return read_table(self.spark, self.root, "bar_history")

    @cached_property
    def bar_feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "bar_feed")

    @cached_property
    def holidays(self) -> DataFrame:
        return read_table(self.spark, self.root, "holidays")

    @cached_property
    def market_events(self) -> DataFrame:
        return read_table(self.spark, self.root, "market_events")

    @cached_property
    def positions(self) -> DataFrame:
        return read_table(self.spark, self.root, "positions")

    @cached_property
    def recon_rules(self) -> DataFrame:
        return read_table(self.spark, self.root, "recon_rules")

    @cached_property
    def external_metrics(self) -> DataFrame:
        return read_table(self.spark, self.root, "external_metrics")
