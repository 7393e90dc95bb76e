"""Independent DuckDB SQL for the queries whose result SQL can state.

Each ``*.sql`` file in ``operators/sql`` computes one query in a plain
relational form (pairwise self-joins, date-range self-joins and correlated
counts rather than the running sums and frames the Spark code uses) over
views named like the stored tables. A file may name earlier queries as if
they were tables; they are supplied as common table expressions, so every
statement is self-contained. Files whose name starts with ``_`` are shared
building blocks, not queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

_FACTS = ["contract_facts"]
# Queries (and building blocks) each SQL file reads besides the stored tables.
DEPENDS = {
    "option_symbol_decode": ["_chain_decoded"],
    "contract_facts": ["_chain_decoded"],
    "symbol_parse_profile": ["_chain_decoded"],
    "unparsed_symbols": ["_chain_decoded"],
    "fact_rejects": ["_chain_decoded"],
    "strike_gex": _FACTS,
    "daily_net_gex": ["strike_gex"],
    "pain_curve": _FACTS,
    "max_pain_by_expiry": ["pain_curve"],
    "max_pain_textbook": _FACTS,
    "max_pain_nearest": ["max_pain_by_expiry"],
    "put_call_ratio": _FACTS,
    "top_oi_strikes": _FACTS,
    "daily_snapshot": ["contract_facts", "max_pain_nearest", "daily_net_gex", "put_call_ratio", "top_oi_strikes"],
    "latest_snapshot": ["daily_snapshot"],
    "gex_trend": ["daily_snapshot"],
    "gex_flip_alerts": ["gex_trend"],
    "atm_iv": _FACTS,
    "iv_percentile": ["atm_iv"],
    "flow_pressure": _FACTS,
    "flow_summary": ["flow_pressure"],
    "position_monitor": ["daily_snapshot", "iv_percentile"],
    "position_mtm": _FACTS,
    "position_lifecycle": ["position_monitor"],
    "top_gex_latest": ["strike_gex"],
    "top_flow_latest": ["flow_pressure"],
    "top_oi_latest": _FACTS,
    "briefing_assessment": ["gex_trend", "position_mtm"],
    "series_mix": _FACTS,
    "oi_totals": _FACTS,
    "spot_consistency_check": _FACTS,
    "facts_not_null_check": _FACTS,
    "greek_null_rate_check": _FACTS,
    "bar_facts": ["_bars_latest"],
    "directional_index": ["bar_facts"],
    "adx": ["directional_index"],
    "atr_percentile": ["bar_facts"],
    "atr_percentile_trailing": ["bar_facts"],
    "market_regime": ["bar_facts", "adx", "atr_percentile"],
    "bar_price_null_check": ["bar_facts"],
    "calendar_role_join": ["contract_facts", "trading_calendar"],
    "missing_pull_days": ["trading_calendar"],
    "calendar_relationship_check": ["contract_facts", "bar_facts", "trading_calendar"],
    "range_check": ["contract_facts", "iv_percentile"],
    "reconcile_metrics": ["daily_snapshot", "bar_facts"],
    "gex_zscore_check": ["daily_net_gex"],
    "gex_by_expiry": _FACTS,
    "bar_regime_changes": ["market_regime"],
    "fact_grain_duplicates": _FACTS,
    "bar_plausibility_check": ["bar_facts"],
    "iv_skew": _FACTS,
    "iv_vs_realized": ["atm_iv", "bar_facts"],
    "max_pain_outcome": ["max_pain_by_expiry", "daily_snapshot", "bar_facts"],
    "position_pnl_attribution": _FACTS,
    "position_risk": ["contract_facts", "bar_facts"],
    "signal_backtest": ["gex_trend", "gex_flip_alerts", "flow_summary", "iv_percentile", "adx", "atr_percentile_trailing", "bar_facts"],
    "gamma_flip_level": _FACTS,
    "quote_consistency_check": _FACTS,
    "event_study": ["bar_facts", "atm_iv"],
    "bar_feed_revisions": ["bars_normalize", "bar_facts"],
}


def _text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def oracle_query(name: str) -> str:
    """A self-contained DuckDB statement computing query ``name``."""
    deps = _closure(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
