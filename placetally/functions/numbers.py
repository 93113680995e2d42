"""Numeric parsing and casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placetally.functions.strings import ColumnOrName, _col

# An optionally signed run of digits, optionally followed by a zero fraction
# (``3`` and ``3.0`` are whole numbers; ``3.5`` and ``many`` are not).
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def whole_number(c: ColumnOrName) -> Column:
    """Whole-number text to ``bigint``; null for fractions, words or overflow."""
    c = _col(c)
    digits = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(WHOLE_NUMBER), digits.try_cast("long"))


def to_count(c: ColumnOrName) -> Column:
    """A count as ``bigint``, truncating toward zero. Text goes through a
    decimal, because ``'3.0'`` does not cast straight to an integer."""
    return _col(c).try_cast("decimal(38,6)").cast("long")
