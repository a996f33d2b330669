"""Measure expressions of the sales and inventory facts.

All are built-in column expressions, so they compile into whole-stage codegen.
Ratios divide exact decimals: Spark's ``decimal(38,0) / decimal(38,0)`` yields
``decimal(38,6)`` rounded half up in one step, which is the rounding the facts
publish (no detour through floating point).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schemas import MONEY, RATIO

DAYS_PER_WEEK = 7
_WHOLE = "decimal(38,0)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_amount(price: Column | str, quantity: Column | str) -> Column:
    """Line amount: unit price times quantity (NULL if either is NULL)."""
    return (col_(price) * col_(quantity)).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as decimal(38,6), rounded half up; NULL for 0 or NULL."""
    return F.try_divide(col_(numerator).cast(_WHOLE), col_(denominator).cast(_WHOLE)).cast(RATIO)


def avg_daily_quantity(weekly_qty: Column | str) -> Column:
    """Weekly quantity spread over seven days, also for partial weeks."""
    return ratio(weekly_qty, F.lit(DAYS_PER_WEEK))


def weeks_of_supply(stock: Column | str, weekly_qty: Column | str) -> Column:
    """Weeks the stock on hand lasts at the week's sales rate."""
    return ratio(stock, weekly_qty)


def low_stock_flag(avg_daily_qty: Column | str, stock: Column | str) -> Column:
    """True when stock covers less than one day of sales; never NULL."""
    avg = col_(avg_daily_qty)
    cond = (avg > 0) & (avg > col_(stock))
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def null_as_zero(c: Column | str) -> Column:
    return F.coalesce(col_(c), F.lit(0))


def sum_or_null(c: Column | str) -> Column:
    """SUM that ignores NULLs and stays NULL when every input is NULL (SQL SUM)."""
    return F.sum(col_(c))
