"""Constraint checks across the refreshed warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from placetally import schemas
from placetally.operators.quality import check_columns, check_foreign_key, check_primary_key
from placetally.plans.warehouse import WAREHOUSE_CTE, Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(w: Warehouse) -> DataFrame:
    """Repeated or incomplete primary keys of the eight tables."""
    return _union([check_primary_key(w.table(t.name), t.key, t.name) for t in schemas.WAREHOUSE_TABLES])


def check_foreign_keys(w: Warehouse) -> DataFrame:
    """Child rows without a parent, across the seven table links."""
    return _union([
        check_foreign_key(w.table(child), w.table(parent), keys, child, parent)
        for child, parent, keys in schemas.FOREIGN_KEYS
    ])


def check_column_limits(w: Warehouse) -> DataFrame:
    """Nulls in NOT NULL columns and values over their character limit, in
    the eight tables and the error log."""
    frames = [check_columns(w.table(t.name), t) for t in schemas.WAREHOUSE_TABLES]
    frames.append(check_columns(w.error_log().select(*schemas.ERROR_LOG.names), schemas.ERROR_LOG))
    return _union(frames)


# DuckDB SQL stating what the checks return over the refreshed warehouse.
def _key_text(cols) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


CHECK_PRIMARY_KEYS_SQL = WAREHOUSE_CTE + "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, {_key_text(t.key)} AS key_value, count(*) AS row_count FROM {t.name} "
    f"GROUP BY {', '.join(t.key)} HAVING count(*) > 1 OR {' OR '.join(f'{k} IS NULL' for k in t.key)}"
    for t in schemas.WAREHOUSE_TABLES
)

CHECK_FOREIGN_KEYS_SQL = WAREHOUSE_CTE + "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{parent}' AS parent_table, {_key_text(keys)} AS key_value FROM {child} c "
    f"WHERE {' AND '.join(f'c.{k} IS NOT NULL' for k in keys)} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
    f"{' AND '.join(f'p.{k} = c.{k}' for k in keys)})"
    for child, parent, keys in schemas.FOREIGN_KEYS
)


def _column_checks(t) -> list[str]:
    out = []
    for c in t.columns:
        if not c.nullable:
            out.append(f"SELECT '{t.name}' AS table_name, '{c.name}' AS column_name, {_key_text(t.key)} AS key_value, "
                       f"'null' AS problem, CAST(NULL AS INTEGER) AS value_chars FROM {t.name} WHERE {c.name} IS NULL")
        if c.max_chars and c.type == "string":
            out.append(f"SELECT '{t.name}', '{c.name}', {_key_text(t.key)}, 'too_long', CAST(length({c.name}) AS INTEGER) "
                       f"FROM {t.name} WHERE length({c.name}) > {c.max_chars}")
    return out


CHECK_COLUMN_LIMITS_SQL = WAREHOUSE_CTE + "\nUNION ALL\n".join(
    q for t in schemas.WAREHOUSE_TABLES for q in _column_checks(t)
)
