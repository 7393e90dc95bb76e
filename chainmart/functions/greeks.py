"""Exposure formulas on option Greeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gex_contribution(gamma: Column, open_interest: Column, spot: Column, option_type: Column) -> Column:
    """Dollar gamma per 1% move of the underlying for one contract row.

    gamma x open interest x 100 shares x spot^2 x 0.01, positive for calls
    and negative for every other side, including an unknown (NULL) one, since
    dealers are assumed short calls' hedges and long puts'. A NULL gamma
    counts as zero exposure.
    """
    magnitude = F.coalesce(gamma, F.lit(0.0)) * open_interest * F.lit(100) * (spot * spot) * F.lit(0.01)
    return F.when(option_type == "call", magnitude).otherwise(-magnitude)
