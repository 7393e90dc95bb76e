"""Jobs without oracle SQL, checked against brute force, exact round trips
or their stated bounds."""

import math
import os
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from chainmart.operators.contracts import contract_facts
from chainmart.operators.signals import flow_pressure
from chainmart.oracle import oracle_query
from chainmart.plans import queries
from chainmart.plans.bars import BarsMart
from chainmart.sources.schemas import BAR_HISTORY, CHAIN_QUOTES
from chainmart.sources.tables import TableSet
from chainmart.streaming.bars import run_bars_ingest_stream
from chainmart.streaming.chain import run_chain_ingest_stream
from chainmart.streaming.flow import run_unusual_flow_stream
from tests.compare import compare, duckdb_rows


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _bars_py(root):
    """Deduplicated bars per ticker (latest load), via the oracle's building block."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bar_history AS SELECT * FROM read_parquet('{root}/bar_history.parquet')")
    sql = oracle_query("bar_facts").split("\n)\n")[0].replace("WITH _bars_latest AS (\n", "")
    rows = con.execute(f"SELECT ticker, trade_date, high, low, close FROM ({sql}) ORDER BY ticker, trade_date").fetchall()
    out = {}
    for t, d, h, lo, c in rows:
        out.setdefault(t, []).append((d, h, lo, c))
    return out


def _tr(series):
    trs, prev = [], None
    for _, h, lo, c in series:
        terms = [x for x in (None if h is None or lo is None else h - lo,
                             None if h is None or prev is None else abs(h - prev),
                             None if lo is None or prev is None else abs(lo - prev)) if x is not None]
        trs.append(max(terms) if terms else None)
        prev = c
    return trs


def test_chain_ingest_matches_brute_force_and_is_idempotent(spark, sf001):
    out = queries.chain_ingest(spark, sf001)
    con = duckdb.connect()
    for t in ("chain_quotes", "chain_docs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    flat = oracle_query("chain_flatten")
    expected = con.execute(f"""
        WITH batch AS ({flat}),
        marks AS (SELECT ticker, max(pull_date) AS m FROM chain_quotes GROUP BY ticker),
        kept AS (SELECT b.* FROM batch b LEFT JOIN marks USING (ticker) WHERE m IS NULL OR b.pull_date >= m
                 QUALIFY row_number() OVER (PARTITION BY pull_date, option_symbol ORDER BY pull_ts_utc DESC) = 1)
        SELECT {", ".join(CHAIN_QUOTES.fieldNames())} FROM chain_quotes q
        WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.pull_date = q.pull_date AND k.option_symbol = q.option_symbol)
        UNION ALL SELECT {", ".join(CHAIN_QUOTES.fieldNames())} FROM kept
    """).fetchall()
    cols = CHAIN_QUOTES.fieldNames()
    assert not compare(out.select(*cols).collect(), cols, expected, cols)
    assert out.columns == CHAIN_QUOTES.fieldNames() + ["expiry", "option_type", "strike"]


def test_upsert_rerun_leaves_table_unchanged(spark, sf001):
    from chainmart.operators.contracts import occ_decode
    from chainmart.sources.chain import chain_flatten
    from chainmart.sources.loads import upsert_into
    from chainmart.sources.sinks import publish_table

    t = TableSet(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{work}/raw"
    publish_table(occ_decode(t.chain_quotes), path, partition_by=["pull_date"])
    batch = occ_decode(chain_flatten(t.chain_docs))
    cols = CHAIN_QUOTES.fieldNames()
    first = _rows(upsert_into(spark, path, batch, ["pull_date", "option_symbol"], "pull_date", f"{work}/s1"), cols)
    again = _rows(upsert_into(spark, path, batch, ["pull_date", "option_symbol"], "pull_date", f"{work}/s2"), cols)
    resumed = _rows(upsert_into(spark, path, batch, ["pull_date", "option_symbol"], "pull_date", f"{work}/s1"), cols)
    assert first == again == resumed


def test_chain_stream_equals_batch_ingest_in_any_split(spark, sf001):
    batch_rows = _rows(queries.chain_ingest(spark, sf001), CHAIN_QUOTES.fieldNames())
    t = TableSet(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = t.chain_docs.withColumn("_part", F.pmod(F.col("landing_id"), F.lit(4)))
    parts = list(range(4))
    random.Random(3).shuffle(parts)
    for i, p in enumerate(parts):
        docs.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{work}/landing/{i}")
    streamed = run_chain_ingest_stream(spark, f"{work}/landing/*", t.chain_quotes, f"{work}/job", max_files=1)
    assert _rows(streamed, CHAIN_QUOTES.fieldNames()) == batch_rows
    resumed = run_chain_ingest_stream(spark, f"{work}/landing/*", t.chain_quotes, f"{work}/job", max_files=1)
    assert _rows(resumed, CHAIN_QUOTES.fieldNames()) == batch_rows


def _check_bar_insert(stored, history, feed_norm):
    cols = BAR_HISTORY.fieldNames()
    hist = _rows(history, cols)
    got = _rows(stored, cols)
    stored_keys = {(r[0], r[1]) for r in hist}
    new_keys = {(r.trade_date, r.ticker) for r in feed_norm.collect()} - stored_keys
    assert len(got) == len(hist) + len(new_keys)
    remaining = list(got)
    for r in hist:
        remaining.remove(r)
    candidates = {}
    for r in _rows(feed_norm, cols):
        candidates.setdefault((r[0], r[1]), set()).add(r)
    assert {(r[0], r[1]) for r in remaining} == new_keys
    assert all(r in candidates[(r[0], r[1])] for r in remaining)


def test_bars_ingest_inserts_only_new_keys(spark, sf001):
    t = TableSet(spark, sf001)
    feed_norm = queries.bars_normalize(spark, sf001)
    _check_bar_insert(queries.bars_ingest(spark, sf001), t.bar_history, feed_norm)


def test_bars_stream_inserts_each_new_key_once(spark, sf001):
    t = TableSet(spark, sf001)
    feed_norm = queries.bars_normalize(spark, sf001)
    load_time = feed_norm.first().pull_ts_utc
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = t.bar_feed.withColumn("_p", F.pmod(F.hash("ticker", "Date"), F.lit(3)))
    for p in range(3):
        feed.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{work}/feed/{p}")
    stored = run_bars_ingest_stream(spark, f"{work}/feed/*", t.bar_history, f"{work}/job", load_time, max_files=1)
    _check_bar_insert(stored, t.bar_history, feed_norm)
    again = run_bars_ingest_stream(spark, f"{work}/feed/*", t.bar_history, f"{work}/job", load_time, max_files=1)
    assert _rows(again, BAR_HISTORY.fieldNames()) == _rows(stored, BAR_HISTORY.fieldNames())


def test_bars_upsert_matches_brute_force(spark, sf001):
    out = queries.bars_upsert(spark, sf001)
    con = duckdb.connect()
    for tname in ("bar_history", "bar_feed"):
        con.execute(f"CREATE VIEW {tname} AS SELECT * FROM read_parquet('{sf001}/{tname}.parquet')")
    norm = oracle_query("bars_normalize")
    expected = con.execute(f"""
        WITH batch AS ({norm}), marks AS (SELECT ticker, max(trade_date) AS m FROM bar_history GROUP BY ticker),
        kept AS (SELECT DISTINCT b.trade_date, b.ticker FROM batch b LEFT JOIN marks USING (ticker) WHERE m IS NULL OR b.trade_date >= m)
        SELECT trade_date, ticker, provider FROM bar_history h
        WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.trade_date = h.trade_date AND k.ticker = h.ticker)
        UNION ALL SELECT trade_date, ticker, 'feed_b' FROM kept
    """).fetchall()
    assert _rows(out, ["trade_date", "ticker", "provider"]) == sorted(expected)


def test_bars_regime_refresh_is_regime_of_loaded_bars(spark, sf001):
    refreshed = queries.bars_regime_refresh(spark, sf001)
    stored = queries.bars_ingest(spark, sf001)
    expected = BarsMart(spark, sf001, bars=stored).regime
    cols = refreshed.columns
    assert not compare(refreshed.collect(), cols, expected.select(*cols).collect(), cols)


def test_unusual_flow_stream_equals_batch_flags(spark, sf001):
    streamed = queries.unusual_flow_stream(spark, sf001)
    batch = queries.flow_pressure(spark, sf001).filter(F.col("flow_pressure_label").isin("UNUSUAL_FLOW", "POSITION_BUILD"))
    assert not compare(streamed.collect(), streamed.columns, batch.select(*streamed.columns).collect(), streamed.columns)


@pytest.mark.parametrize("parts", [[0], [0, 1, 0, 2, 0]])
def test_unusual_flow_stream_takes_files_without_rows(spark, sf0001, tmp_path, parts):
    """Each part is a micro-batch of its own; part 0 has no rows."""
    t = TableSet(spark, sf0001)
    early = F.col("pull_date") < F.lit("2026-05-01").cast("date")
    rows = {0: t.chain_quotes.limit(0), 1: t.chain_quotes.where(early), 2: t.chain_quotes.where(~early)}
    for i, part in enumerate(parts):
        rows[part].coalesce(1).write.parquet(f"{tmp_path}/chain/{i}")
    streamed = run_unusual_flow_stream(spark, f"{tmp_path}/chain/*", t.positions, f"{tmp_path}/out", max_files=1)
    given = t.chain_quotes.where(F.lit(1 in parts))
    batch = flow_pressure(contract_facts(given, t.positions)).filter(F.col("flow_pressure_label").isin("UNUSUAL_FLOW", "POSITION_BUILD"))
    assert not compare(streamed.collect(), streamed.columns, batch.select(*streamed.columns).collect(), streamed.columns)


def test_wilder_atr_and_adx_match_a_plain_loop(spark, sf001):
    bars = _bars_py(sf001)
    atr = {(r.ticker, r.trade_date): r.wilder_atr for r in queries.wilder_atr(spark, sf001).collect()}
    adx = {(r.ticker, r.trade_date): r.adx for r in queries.wilder_adx(spark, sf001).collect()}
    for ticker, series in bars.items():
        trs = _tr(series)
        w = None
        for i, (d, *_rest) in enumerate(series):
            if i == 13:
                w = None if any(x is None for x in trs[:14]) else sum(trs[:14]) / 14
            elif i > 13:
                w = None if w is None or trs[i] is None else (13 * w + trs[i]) / 14
            got = atr[(ticker, d)]
            assert (got is None or (isinstance(got, float) and math.isnan(got))) if w is None else got == pytest.approx(w, rel=1e-12)
        pdm, mdm = [0.0], [0.0]
        for i in range(1, len(series)):
            up = None if series[i][1] is None or series[i - 1][1] is None else series[i][1] - series[i - 1][1]
            dn = None if series[i][2] is None or series[i - 1][2] is None else series[i - 1][2] - series[i][2]
            pdm.append(up if up is not None and dn is not None and up > dn and up > 0 else 0.0)
            mdm.append(dn if up is not None and dn is not None and dn > up and dn > 0 else 0.0)
        s = [None, None, None]
        dxs = []
        a = None
        for i, (d, *_rest) in enumerate(series):
            if i == 14:
                s = [sum(v[1:15]) for v in (trs, pdm, mdm)] if all(x is not None for x in trs[1:15]) else [None] * 3
            elif i > 14 and s[0] is not None and trs[i] is not None:
                s = [s[k] - s[k] / 14 + (trs, pdm, mdm)[k][i] for k in range(3)]
            elif i > 14:
                s = [None] * 3
            if i >= 14 and s[0] is not None:
                pdi = 0.0 if s[0] == 0 else 100 * s[1] / s[0]
                mdi = 0.0 if s[0] == 0 else 100 * s[2] / s[0]
                dxs.append(0.0 if pdi + mdi == 0 else 100 * abs(pdi - mdi) / (pdi + mdi))
            elif i >= 14:
                dxs.append(None)
            if i == 27:
                a = None if any(x is None for x in dxs[:14]) else sum(dxs[:14]) / 14
            elif i > 27:
                a = None if a is None or dxs[-1] is None else (13 * a + dxs[-1]) / 14
            got = adx[(ticker, d)]
            if a is None:
                assert got is None or math.isnan(got)
            else:
                assert got == pytest.approx(a, rel=1e-9)


def test_approximate_percentiles_stay_within_one_point(spark, sf001):
    exact = {(r.ticker, r.trade_date): r.atr_percentile_60d for r in queries.atr_percentile(spark, sf001).collect()}
    approx = queries.atr_percentile_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert abs(r.atr_percentile_60d - exact[(r.ticker, r.trade_date)]) <= 1.0
        assert 0.0 <= r.atr_percentile_60d <= 100.0
    from chainmart.operators import signals
    from chainmart.plans.options import OptionsMart

    assert queries.iv_percentile_approx(spark, sf001).count() == queries.iv_percentile(spark, sf001).count()
    # A low min_obs makes the percentile defined on most rows of this small history.
    atm = OptionsMart(spark, sf001).atm_iv
    iv_exact = {(r.pull_date, r.ticker, r.expiry_bucket): r for r in signals.iv_percentile(atm, min_obs=20).collect()}
    approx_rows = signals.iv_percentile_approx(atm, min_obs=20).collect()
    assert len(approx_rows) == len(iv_exact)
    checked = 0
    for r in approx_rows:
        e = iv_exact[(r.pull_date, r.ticker, r.expiry_bucket)]
        assert (r.iv_percentile_252d is None) == (e.iv_percentile_252d is None)
        assert (r.history_days, r.iv_avg_trailing, r.iv_min_trailing, r.iv_max_trailing) == (
            e.history_days, e.iv_avg_trailing, e.iv_min_trailing, e.iv_max_trailing)
        if e.iv_percentile_252d is not None:
            checked += 1
            assert abs(r.iv_percentile_252d - e.iv_percentile_252d) <= 1.0
            assert 0.0 <= r.iv_percentile_252d <= 100.0
            if r.iv_regime != e.iv_regime:
                assert min(abs(e.iv_percentile_252d - 25), abs(e.iv_percentile_252d - 75)) <= 1.0
    assert checked > 100


def test_contract_count_within_five_percent(spark, sf001):
    cols, exact = duckdb_rows(sf001, "SELECT ticker, date_trunc('month', pull_date) AS m, count(DISTINCT option_symbol), count(*) "
                                     "FROM chain_quotes GROUP BY ALL")
    want = {(t, m.date() if hasattr(m, "date") else m): (d, n) for t, m, d, n in exact}
    got = queries.contract_count_approx(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        d, n = want[(r.ticker, r.month)]
        assert r.rows == n
        assert abs(r.distinct_contracts - d) <= 0.05 * d


def test_facts_and_rejects_account_for_every_raw_row(spark, sf001):
    raw = TableSet(spark, sf001).chain_quotes.count()
    facts = queries.contract_facts(spark, sf001).count()
    rejects = queries.fact_rejects(spark, sf001)
    assert facts + rejects.count() == raw
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {
        "superseded", "undecodable", "no_spot", "no_open_interest", "near_expiry"}


def test_scorecard_counts_match_checks(spark, sf001):
    card = {r.control_class: r for r in queries.quality_scorecard(spark, sf001).collect()}
    assert set(card) == {"primary_key", "duplicates", "foreign_key", "volume", "ranges", "null_rate", "freshness", "reconciliation"}
    assert card["primary_key"].violation_count == queries.chain_duplicate_keys(spark, sf001).count()
    assert card["volume"].violation_count == queries.chain_row_count_check(spark, sf001).count()
    nulls = queries.greek_null_rate_check(spark, sf001).count() + queries.facts_not_null_check(spark, sf001).count()
    assert card["null_rate"].violation_count == nulls
    for r in card.values():
        assert r.status == ("pass" if r.violation_count == 0 else r.status)
        assert r.status in ("pass", "warn", "fail")


def test_seed_check_finds_planted_violations():
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    checks = {r.check for r in queries.holiday_seed_check(spark, root).collect()}
    assert {"unique", "accepted_values"} <= checks


def test_dashboard_has_one_row_per_day_and_position(spark, sf001):
    board = queries.dashboard(spark, sf001)
    n = board.count()
    assert n == board.select("pull_date", "ticker", "position_id").distinct().count()
    monitor = queries.position_monitor(spark, sf001).count()
    snap = queries.daily_snapshot(spark, sf001)
    held = TableSet(spark, sf001).positions.select("ticker").distinct()
    assert n == monitor + snap.join(held, "ticker", "left_anti").count()
    assert len(board.columns) == 53
    flagged = board.filter("has_fomc OR has_nfp OR has_cpi OR has_earnings").count()
    assert 0 < flagged < n


def test_briefing_has_one_row_per_ticker(spark, sf001):
    brief = queries.daily_briefing(spark, sf001)
    tickers = TableSet(spark, sf001).chain_quotes.select("ticker").distinct().count()
    assert brief.count() == brief.select("ticker").distinct().count() == tickers


def test_tickers_are_independent_and_partitioning_does_not_matter(spark, sf001):
    from chainmart.operators import contracts, exposure, signals

    t = TableSet(spark, sf001)
    ticker = t.chain_quotes.select(F.min("ticker")).first()[0]

    def trend(chain):
        return signals.gex_trend(exposure.daily_snapshot(contracts.contract_facts(chain, t.positions)))

    alone = trend(t.chain_quotes.filter(F.col("ticker") == ticker))
    together = trend(t.chain_quotes).filter(F.col("ticker") == ticker)
    cols = alone.columns
    assert not compare(alone.collect(), cols, together.collect(), cols)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        reshuffled = trend(t.chain_quotes).filter(F.col("ticker") == ticker).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not compare(reshuffled, cols, together.collect(), cols)


def test_kept_marks_table_tracks_the_store(spark, sf001):
    from chainmart.operators.contracts import occ_decode
    from chainmart.sources.chain import chain_flatten
    from chainmart.sources.loads import high_water_marks, upsert_into
    from chainmart.sources.sinks import publish_table

    t = TableSet(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, marks = f"{work}/raw", f"{work}/marks"
    publish_table(occ_decode(t.chain_quotes), path, partition_by=["pull_date"])
    docs = t.chain_docs
    first_half = docs.filter(F.col("pull_date") < "2026-07-01")
    keys = ["pull_date", "option_symbol"]
    cols = CHAIN_QUOTES.fieldNames()
    for i, part in enumerate([first_half, docs]):
        stored = upsert_into(spark, path, occ_decode(chain_flatten(part)), keys, "pull_date", f"{work}/s{i}", marks_path=marks)
        assert _rows(spark.read.parquet(marks), ["ticker", "_mark"]) == _rows(high_water_marks(stored, "pull_date"), ["ticker", "_mark"])
    plain = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_table(occ_decode(t.chain_quotes), f"{plain}/raw", partition_by=["pull_date"])
    for i, part in enumerate([first_half, docs]):
        expected = upsert_into(spark, f"{plain}/raw", occ_decode(chain_flatten(part)), keys, "pull_date", f"{plain}/s{i}")
    assert _rows(stored, cols) == _rows(expected, cols)
