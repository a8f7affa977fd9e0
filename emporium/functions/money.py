"""Decimal money arithmetic with explicit result types."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LINE_AMOUNT = "decimal(18,2)"
MONEY_SUM = "decimal(22,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Unit price times quantity as ``decimal(18,2)``; NULL when either is NULL."""
    return (_col(price) * _col(quantity)).cast(LINE_AMOUNT)


def money_sum(c: Column | str) -> Column:
    """Sum of amounts as ``decimal(22,2)``."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def money_sum_or_zero(c: Column | str) -> Column:
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY_SUM))
