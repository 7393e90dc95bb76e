"""JSON documents, good and bad. All of them are made up for the test."""

import json
from datetime import date, datetime

import pytest

from chainmart.sources.documents import load_documents, load_report, parse_documents

GOOD = {"timestamp": "2026-07-01 16:00", "data": {"close": 20.5, "options": [{"option": 'A "quoted"\nélan', "bid": 1, "volume": 12.5, "tick": None}, {"option": None}, None]}}

CASES = [
    (GOOD, None, 1),
    ({"more": {"close": "x"}, "data": {"options": [{"note": [1], "option": "B"}], "close": None}}, None, 1),
    ({"data": {"close": 1, "options": []}}, None, 0),
    ({"data": None}, None, 0),
    ({}, None, 0),
    ({"data": {"close": "n/a", "options": []}}, "wrong_type", 0),
    ({"data": {"close": "NaN"}}, "wrong_type", 0),
    ({"data": {"close": True}}, "wrong_type", 0),
    ({"data": {"options": [{"option": "C"}, {"option": 12}]}}, "wrong_type", 0),
    ({"data": {"options": [{"option": "C", "bid": "1.5"}]}}, "wrong_type", 0),
    ({"data": {"options": {"option": "C"}}}, "wrong_type", 0),
    ({"timestamp": 5}, "wrong_type", 0),
    ({"data": [1]}, "wrong_type", 0),
]
TEXTS = [(json.dumps(doc), reason, n) for doc, reason, n in CASES] + [
    (json.dumps(GOOD)[:60], "malformed", 0),
    (json.dumps(GOOD) + "}", "malformed", 0),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), "malformed", 0),
    ("", "malformed", 0),
    (None, "malformed", 0),
    (" \n " + json.dumps(GOOD, indent=3) + " ", None, 1),
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [(i, date(2026, 7, 1), "AAA", "feed", datetime(2026, 7, 1, 17), text) for i, (text, _, _) in enumerate(TEXTS)]
    schema = "landing_id long, pull_date date, ticker string, provider string, pull_ts_utc timestamp_ntz, document string"
    return spark.createDataFrame(rows, schema)


def test_reasons(landed):
    found = {r.landing_id: r.reason for r in parse_documents(landed).select("landing_id", "reason").collect()}
    assert found == {i: reason for i, (_, reason, _) in enumerate(TEXTS)}


def test_report_and_rows(spark, landed, tmp_path):
    report = {r.landing_id: (r.run_status, r.rows_ingested) for r in load_report(landed).collect()}
    assert report == {i: ("FAILED" if reason else "SUCCESS", n) for i, (_, reason, n) in enumerate(TEXTS)}
    rows = load_documents(landed, f"{tmp_path}/rejected").collect()
    assert len(rows) == sum(n for _, _, n in TEXTS)
    first = next(r for r in rows if r.bid == 1)
    assert (first.option_symbol, first.volume, first.underlying_close, first.feed_timestamp) == ('A "quoted"\nélan', 13, 20.5, "2026-07-01 16:00")
    kept = {(r.landing_id, r.document) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert kept == {(i, text) for i, (text, reason, _) in enumerate(TEXTS) if reason}
