"""Physical plans stay distributed: no cartesian or nested-loop joins, no
row-at-a-time Python, and no window or sort that gathers a whole table into
one partition."""

import contextlib
import io

import pytest

from chainmart.operators import exposure
from chainmart.plans import queries
from chainmart.plans.options import OptionsMart
from chainmart.plans.publish import publish_marts

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "Exchange SinglePartition")
NAMES = (
    "strike_gex", "pain_curve", "max_pain_by_expiry", "flow_pressure", "flow_summary", "atm_iv",
    "top_flow_latest", "top_oi_latest", "missing_pull_days", "calendar_role_join", "symbol_parse_profile",
    "unparsed_symbols", "directional_index", "market_regime", "atr_percentile_trailing",
    "atr_percentile_approx", "reconcile_metrics", "dashboard", "fact_rejects", "option_symbol_decode",
)


def explained(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_distributed(spark, sf0001, name):
    plan = explained(getattr(queries, name)(spark, sf0001))
    assert "Physical Plan" in plan
    assert not [op for op in FORBIDDEN if op in plan]


def test_summaries_share_one_aggregate_of_the_facts(spark, sf0001):
    mart = OptionsMart(spark, sf0001, store_facts=True)
    assert "Aggregate" in explained(exposure.strike_cells(mart.facts))
    assert "Aggregate" not in explained(mart.cells)


def test_dated_facts_are_sent_once(spark, sf0001):
    mart, plain = OptionsMart(spark, sf0001, store_facts=True, dated_facts=True), OptionsMart(spark, sf0001).facts
    assert explained(mart.placed_facts()).count("hashpartitioning(pull_date") == 1
    assert mart.facts.exceptAll(plain).isEmpty() and plain.exceptAll(mart.facts).isEmpty()


def test_published_tables_are_built_from_stored_cells(spark, sf0001, tmp_path):
    publish_marts(spark, sf0001, str(tmp_path))
    cells, published = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("_parts/strike_cells", "strike_gex"))
    assert not published.isEmpty() and published.exceptAll(cells.select(*published.columns)).isEmpty()
