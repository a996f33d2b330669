"""Row comparison for change detection.

``rows_equal`` and ``rows_differ`` compare NULL-safely (NULL equals NULL, NULL
differs from any value) and compare text exactly, so a change of case or a
trailing space is a change. The ``compat_*`` variants reproduce the legacy
merges: plain ``=``/``!=`` under three-valued logic for some columns and
``COALESCE(x, 0)`` for others, which misses changes to and from NULL.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _l(prefix: str, c: str) -> Column:
    return F.col(f"{prefix}.{c}") if prefix else F.col(c)


def rows_equal(left: str, right: str, columns: Iterable[str], right_names=None) -> Column:
    """AND of NULL-safe equalities of ``left.c`` and ``right.c`` over ``columns``."""
    right_names = right_names or {}
    terms = [_l(left, c).eqNullSafe(_l(right, right_names.get(c, c))) for c in columns]
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def rows_differ(left: str, right: str, columns: Iterable[str], right_names=None) -> Column:
    """True when any column differs NULL-safely; the exact negation of ``rows_equal``."""
    return ~rows_equal(left, right, columns, right_names)


def count_differences(left: str, right: str, columns: Iterable[str]) -> Column:
    """Number of columns that differ NULL-safely (an int)."""
    terms = [F.when(~_l(left, c).eqNullSafe(_l(right, c)), 1).otherwise(0) for c in columns]
    return reduce(lambda a, b: a + b, terms, F.lit(0)).cast("int")


def _compat_side(prefix: str, c: str, zeroed: set[str], names: dict) -> Column:
    col = _l(prefix, names.get(c, c))
    return F.coalesce(col, F.lit(0)) if c in zeroed else col


def compat_rows_match(left, right, columns, zeroed, right_names=None) -> Column:
    """The legacy insert merge's match: ``=`` folded with AND, some columns via COALESCE(x, 0).

    NULL in a plainly compared column makes the match NULL, i.e. not matched.
    """
    right_names = right_names or {}
    zeroed = set(zeroed)
    terms = [
        _compat_side(left, c, zeroed, {}) == _compat_side(right, c, zeroed, right_names)
        for c in columns
    ]
    return reduce(lambda a, b: a & b, terms)


def compat_rows_changed(left, right, columns, zeroed, right_names=None) -> Column:
    """The legacy update merge's condition: ``!=`` folded with OR (NULL is not a change)."""
    right_names = right_names or {}
    zeroed = set(zeroed)
    terms = [
        _compat_side(left, c, zeroed, {}) != _compat_side(right, c, zeroed, right_names)
        for c in columns
    ]
    return reduce(lambda a, b: a | b, terms)
