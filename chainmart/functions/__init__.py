"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from chainmart.functions.numeric import round_half_away, safe_div, wall_clock
from chainmart.functions.symbols import decode_option_symbol
from chainmart.functions.greeks import gex_contribution

__all__ = ["round_half_away", "safe_div", "wall_clock", "decode_option_symbol", "gex_contribution"]
