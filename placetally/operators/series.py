"""Wide cumulative series to long daily rows.

A feed row holds one running total per date column. The daily value of a
column is its total minus the previous column's, in column order and per row
(two rows with the same key stay separate series). Packing the date columns
into one array keeps the whole computation inside one projection: no shuffle,
no sort, one pass over the feed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_of(items: Sequence[str]) -> Column:
    """``array(...)`` over SQL expression texts, built in one call: a feed has a
    column per day, and one Column object per element would cost a round trip
    to the JVM each."""
    return F.expr(f"array({', '.join(items)})")


def date_array(dates: Sequence[_dt.date]) -> Column:
    """A literal array of dates."""
    return array_of([f"DATE'{d.isoformat()}'" for d in dates])


def non_empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The ``columns`` holding at least one value, in their given order.

    Every non-null cell contributes its column position; positions are
    de-duplicated with partial aggregation, so at most one row per position
    and task crosses the network, and only column positions (never data rows)
    reach the driver.
    """
    if not columns:
        return []
    cells = df.select(F.posexplode(array_of([f"{quote_name(c)} IS NOT NULL" for c in columns])))
    seen = cells.filter(F.col("col")).select("pos").distinct().collect()
    present = {r["pos"] for r in seen}
    return [c for i, c in enumerate(columns) if i in present]


def cumulative_to_daily(values: Column) -> Column:
    """Array of running totals to array of daily changes: the first element
    keeps its value, each later one is minus its predecessor. Negative
    corrections and zeros stay, so the daily values sum to the last total."""
    return F.transform(values, lambda x, i: x - F.coalesce(F.get(values, i - 1), F.lit(0)))


def unpivot_dates(values: Column, dates: Sequence[_dt.date], value_name: str = "quantity") -> Column:
    """Array of per-date values to an array of ``(reportdate, value)`` structs,
    ready for ``inline``."""
    labels = date_array(dates)
    return F.transform(
        values, lambda x, i: F.struct(F.get(labels, i).alias("reportdate"), x.alias(value_name))
    )


def daily_rows(df: DataFrame, id_cols: Sequence[Column], value_cols: Sequence[str], dates: Sequence[_dt.date]) -> DataFrame:
    """Difference and unpivot in one projection: one output row per input row
    and value column, with ``id_cols``, ``reportdate`` and ``quantity``."""
    totals = array_of([quote_name(c) for c in value_cols])
    return df.select(*id_cols, F.inline(unpivot_dates(cumulative_to_daily(totals), dates)))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Several daily tables presented as one, keeping duplicates."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out
