"""Spend aggregates in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import exact_mean, to_money


def money_sum(amount: str = "amount_paid_usd") -> Column:
    """Exact 9-place sum of the non-NULL amounts; NULL when there are none."""
    return F.sum(to_money(amount))


def money_mean(amount: str = "amount_paid_usd") -> Column:
    """Exact 9-place sum over the non-NULL count, rounded half away from zero; NULL for none."""
    return exact_mean(F.sum(to_money(amount)), F.count(amount))


def rows() -> Column:
    return F.count(F.lit(1))
