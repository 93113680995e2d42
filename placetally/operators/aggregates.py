"""Aggregations: dimensions, lookups and averages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_dimension(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Distinct rows over all chosen columns (renamed when a mapping is given).

    Distinct over every column, not per key: a key with two names survives
    twice, so the key check of the load sees the conflict.
    """
    if isinstance(columns, Mapping):
        cols = [F.col(src).alias(dst) for src, dst in columns.items()]
    else:
        cols = [F.col(c) for c in columns]
    return df.select(*cols).distinct()


def annual_average(df: DataFrame, keys: Sequence[str], value: str, years: int = 4, out: str | None = None) -> DataFrame:
    """``sum(value) / years`` per key. The divisor is fixed, not the number of
    years present; nulls are ignored and a key with only nulls gets null."""
    return df.groupBy(*keys).agg((F.sum(value) / F.lit(float(years))).alias(out or value))


def build_lookup_table(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per key with the value of its row of highest ``order``."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))
