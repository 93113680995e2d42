"""Joins of the geography and fact tables.

Most carry no broadcast hint: Spark broadcasts a side by its size in bytes and
shuffles it otherwise. The geography is itself a join, whose size Spark cannot
tell before it runs; there the number of counties decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counties up to which the geography is sent to every task, at about 100 bytes each.
BROADCAST_COUNTIES = 1_000_000


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond


def flatten_hierarchy(regions: DataFrame, divisions: DataFrame, states: DataFrame) -> DataFrame:
    """Regions, divisions and states in one row per state. Inner joins on
    region, then on (region, division): childless parents and parentless
    states vanish."""
    return regions.join(divisions, "region").join(states, ["region", "division"])


def strict_lookup(df: DataFrame, column: str, mapping: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = ``mapping[value]`` where ``mapping[key]`` equals ``column``
    exactly. A row without a match fails the job when it is evaluated."""
    lookup = mapping.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(lookup, df[column] == lookup["_lk"], "left")
    missing = F.raise_error(
        F.concat(F.lit(f"no {value} for {column}: "), F.coalesce(F.col(column), F.lit("<null>")))
    )
    return joined.withColumn(out, F.coalesce(F.col("_lv"), missing)).drop("_lk", "_lv")


def semi_join_known_keys(df: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` equal a row of ``dim``; never duplicates,
    and null keys never match."""
    known = dim.select(*keys).distinct()
    return df.join(known, list(keys), "left_semi")


def anti_join_known_keys(df: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` equal no row of ``dim`` (null keys included)."""
    known = dim.select(*keys).distinct()
    return df.join(known, null_safe_on(df, known, keys), "left_anti")


def geography_dimension(
    regions: DataFrame, bridge: DataFrame, divisions: DataFrame, states: DataFrame, counties: DataFrame
) -> DataFrame:
    """One row per county with its region, division and state, all joins inner.
    A state linked to two divisions gives its counties twice."""
    return (
        regions.join(bridge, "regionid")
        .join(divisions, "divisionid")
        .join(states, "statefips")
        .join(counties, "statefips")
        .select(
            "regionid",
            "regionname",
            "divisionid",
            "divisionname",
            "statefips",
            "statecode",
            "countyfips",
            "countyname",
        )
    )


def join_dimension_to_fact(geo: DataFrame, fact: DataFrame, counties: int | None = None) -> DataFrame:
    """Attach geography to each fact row on (statefips, countyfips).

    With a number of ``counties`` within bounds the facts stay where they are;
    otherwise, or if it is not known, Spark chooses the join."""
    small = counties is not None and counties <= BROADCAST_COUNTIES
    return fact.join(F.broadcast(geo) if small else geo, ["statefips", "countyfips"])


def align_facts(cases: DataFrame, deaths: DataFrame) -> DataFrame:
    """Cases and deaths side by side: inner join on county and date, so a
    county-day present in only one table is absent."""
    keys = ["statefips", "countyfips", "reportdate"]
    return cases.select(*keys, F.col("quantity").alias("cases")).join(
        deaths.select(*keys, F.col("quantity").alias("deaths")), keys
    )


def update_from_aggregate(
    target: DataFrame, aggregate: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Set ``column`` on every target row from a per-key aggregate; a target
    row without a match gets null (older values are replaced too)."""
    kept = [c for c in target.columns if c != column]
    out = target.select(*kept).join(aggregate.select(*keys, column), list(keys), "left")
    return out.select(*target.columns)
