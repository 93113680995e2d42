"""Constraint checks. Spark's Parquet tables do not enforce keys, nullability
or character limits, so each constraint is a job that returns the violating
rows; an empty result means the constraint holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.schemas import TableSpec


def key_text(keys: Sequence[str]) -> Column:
    """Key columns as text joined by ``|``, a null part as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def check_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows or having a null part:
    ``table_name, key_value, row_count``. Counting is partial per task, so a
    hot key costs one row per task in the shuffle."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter((F.col("row_count") > 1) | any_null).select(
        F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"), "row_count"
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str], child_table: str, parent_table: str
) -> DataFrame:
    """Child rows whose link has no equal parent key:
    ``child_table, parent_table, key_value``. Rows with a null link column are
    not orphans."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    orphans = child.filter(complete).join(parent.select(*keys).distinct(), list(keys), "left_anti")
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(parent_table).alias("parent_table"),
        key_text(keys).alias("key_value"),
    )


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values null where the spec forbids it or longer than their limit:
    ``table_name, column_name, key_value, problem, value_chars``. One pass over
    the table; each row yields one entry per offending value."""
    entry_type = "struct<column_name:string,problem:string,value_chars:int>"
    entries = []
    for col in spec.columns:
        c = F.col(col.name)
        if not col.nullable:
            entries.append(
                F.when(
                    c.isNull(),
                    F.struct(F.lit(col.name).alias("column_name"), F.lit("null").alias("problem"),
                             F.lit(None).cast("int").alias("value_chars")),
                ).cast(entry_type)
            )
        if col.max_chars is not None:
            chars = F.length(c.cast("string"))
            entries.append(
                F.when(
                    chars > col.max_chars,
                    F.struct(F.lit(col.name).alias("column_name"), F.lit("too_long").alias("problem"),
                             chars.alias("value_chars")),
                ).cast(entry_type)
            )
    key_value = key_text(spec.key) if spec.key else F.lit(None).cast("string")
    found = df.select(
        key_value.alias("key_value"),
        F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("_problems"),
    )
    return found.select(
        F.lit(spec.name).alias("table_name"), "key_value", F.explode("_problems").alias("_p")
    ).select("table_name", "_p.column_name", "key_value", "_p.problem", "_p.value_chars")


def first_violation(checks: DataFrame) -> list:
    """At most one violating row, to decide whether a table may be published."""
    return checks.limit(1).collect()
