"""Loads and streams that stop at any point, with rows written out by hand."""

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from chainmart.operators.contracts import contract_facts
from chainmart.operators.signals import flow_pressure
from chainmart.sources import loads, sinks
from chainmart.sources.loads import insert_new_into, upsert_into
from chainmart.sources.tables import TableSet
from chainmart.streaming.common import file_stream
from chainmart.streaming.flow import ALERT_LABELS, run_unusual_flow_stream

SCHEMA = "day date, ticker string, price double, pull_ts_utc timestamp_ntz"


def day(n):
    return dt.date(2026, 6, n)


def row(n, ticker, price, hour=0):
    return (day(n), ticker, price, dt.datetime(2026, 7, 1, hour))


STORED = [row(1, "A", 1.0), row(2, "A", 2.0), row(2, "B", 20.0), row(2, "B", 20.0), row(3, "A", 3.0)]
BATCH = [row(2, "A", 99.0), row(3, "A", 3.5, 1), row(3, "A", 3.4), row(4, "A", 4.0), row(2, "B", 21.0), row(1, "C", 5.0)]
# A is stored up to day 3, so its day 2 is too old; C is new.
LOADED = [row(1, "A", 1.0), row(1, "C", 5.0), row(2, "A", 2.0), row(2, "B", 21.0), row(3, "A", 3.5, 1), row(4, "A", 4.0)]


def contents(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("day", "ticker", "price", "pull_ts_utc").collect())


@pytest.fixture
def store(spark, tmp_path):
    path = str(tmp_path / "store")
    spark.createDataFrame(STORED, SCHEMA).write.partitionBy("day").parquet(path)
    return path


def load(spark, store, state, rows=BATCH, **more):
    return upsert_into(spark, store, spark.createDataFrame(rows, SCHEMA), ["day", "ticker"], "day", state, **more)


class Stopped(Exception):
    pass


def stop(*_, **__):
    raise Stopped


def lose_a_day(staged, path, partition_by):
    """What a stop within Spark's own partition overwrite leaves behind."""
    shutil.rmtree(os.path.join(path, "day=2026-06-02"))
    raise Stopped


def stop_at_the_end(spark, path):
    if path.endswith("finished"):
        raise Stopped
    sinks.mark(spark, path)


@pytest.mark.parametrize(
    "module, name, fault",
    [(loads, "replace_partitions", stop), (sinks, "swap_partitions", stop), (sinks, "swap_partitions", lose_a_day), (loads, "mark", stop_at_the_end)],
    ids=["before staging", "after staging", "with a day removed", "after the swap"],
)
def test_a_stopped_upsert_goes_on(spark, store, tmp_path, monkeypatch, module, name, fault):
    state = str(tmp_path / "state")
    with monkeypatch.context() as patch:
        patch.setattr(module, name, fault)
        with pytest.raises(Stopped):
            load(spark, store, state)
    load(spark, store, state)
    assert contents(spark, store) == LOADED


def test_a_finished_load_changes_nothing_when_rerun(spark, store, tmp_path):
    marks = str(tmp_path / "marks")
    load(spark, store, str(tmp_path / "one"), marks_path=marks)
    load(spark, store, str(tmp_path / "two"), [row(4, "A", 4.5), row(3, "A", 0.0)], marks_path=marks)
    newer = [r for r in LOADED if r[:2] != (day(4), "A")] + [row(4, "A", 4.5)]
    assert contents(spark, store) == sorted(newer)
    load(spark, store, str(tmp_path / "one"), marks_path=marks)
    assert contents(spark, store) == sorted(newer)


def test_insert_adds_new_keys_once(spark, tmp_path):
    store = str(tmp_path / "bars")
    spark.createDataFrame(STORED, SCHEMA).write.parquet(store)
    batch = spark.createDataFrame(BATCH, SCHEMA)
    for _ in range(2):
        insert_new_into(spark, store, batch, ["day", "ticker"], "day")
        assert contents(spark, store) == sorted([*STORED, row(4, "A", 4.0), row(1, "C", 5.0)])


def test_file_stream_reads_only_its_file(spark, tmp_path):
    table = spark.createDataFrame([(1,)], "x int")
    table.write.parquet(str(tmp_path / "rows.parquet"))
    table.write.parquet(str(tmp_path / "rows.parquet.old"))
    query = file_stream(spark, str(tmp_path / "rows.parquet"), table.schema).writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == 1


def test_flow_stream_with_late_and_superseded_rows_and_a_restart(spark, sf0001, tmp_path):
    t = TableSet(spark, sf0001)
    chain = t.chain_quotes.withColumn("part", F.pmod(F.xxhash64("pull_date", "pull_ts_utc", "option_symbol"), F.lit(4)))
    order = [0, 1, 2, 3]
    random.Random(4).shuffle(order)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "job")

    def land(parts):
        for part in parts:
            chain.filter(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{landing}/{part}")

    land(order[:3])
    run_unusual_flow_stream(spark, f"{landing}/*", t.positions, out, buckets=4, max_files=1)
    land(order[3:])
    got = run_unusual_flow_stream(spark, f"{landing}/*", t.positions, out, buckets=4, max_files=1)
    expected = flow_pressure(contract_facts(t.chain_quotes, t.positions)).filter(F.col("flow_pressure_label").isin(*ALERT_LABELS))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))
    assert got.count() > 0
