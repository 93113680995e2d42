"""Projections, renames and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep (and order) ``keep`` if given, then drop ``drop``."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def lowercase_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def rename_by_position(df: DataFrame, id_names: Iterable[str]) -> DataFrame:
    """Name the leading columns ``id_names`` whatever their headers say."""
    names = list(id_names)
    renames = {old: new for old, new in zip(df.columns, names) if old != new}
    return df.withColumnsRenamed(renames) if renames else df


def filter_summary_level(df: DataFrame, column: str, level) -> DataFrame:
    """Keep rows of one summary level: ``50`` compares as an integer,
    ``'050'`` as exact text."""
    c = F.col(column)
    if isinstance(level, int):
        return df.filter(c.try_cast("long") == F.lit(level))
    return df.filter(c == F.lit(level))


def exclude_territories(df: DataFrame, column: str = "statefips", codes: Iterable[str] = ("72",)) -> DataFrame:
    """Drop rows of territories (by state code); rows without a code stay."""
    return df.filter(~F.coalesce(F.col(column).isin(*codes), F.lit(False)))


def complete_rows(columns: Iterable[str]) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(complete_rows(columns if columns is not None else df.columns))


def tag_measure(df: DataFrame, label: str) -> DataFrame:
    """Add ``type``: ``'c'`` when the label is exactly ``cases``, else ``'d'``."""
    return df.withColumn("type", F.lit("c" if label == "cases" else "d"))


def route_by_measure(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split daily records into cases (``type = 'c'``) and deaths (``'d'``);
    any other or null type goes nowhere."""
    return df.filter(F.col("type") == "c"), df.filter(F.col("type") == "d")


def drop_empty_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop those of ``columns`` (all by default) that are null in every row.
    One aggregation finds them; only column names reach the driver."""
    from placetally.operators.series import non_empty_columns

    candidates = list(columns) if columns is not None else df.columns
    keep = set(non_empty_columns(df, candidates))
    return df.select(*[c for c in df.columns if c not in candidates or c in keep])


def sort_dimension(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows in ascending key order, for dimension tables written in key order
    (a range-partitioned sort: no single task holds the whole table)."""
    return df.orderBy(*keys)
