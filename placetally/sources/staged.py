"""Staged CSV files: writing them and reading them back with the load rules.

The rules of the loader, which no built-in CSV mode reproduces:

* line 1 of every file is a header and is skipped;
* fields split on commas and may be enclosed in double quotes (a doubled
  quote inside is one quote); nothing is trimmed;
* fields bind by position; missing trailing fields and empty fields are null,
  surplus fields are ignored;
* a line is rejected when every field is null (an empty line too), when a
  text field exceeds its character limit, when a number field is not a whole
  number or when a date field is not a valid ``yyyy-MM-dd`` date.

So lines are read as text (``sources.lines``), split with ``from_csv`` into
string fields, and classified here. Accepted and rejected lines come out of
one pass; the reason is the first failing test in field order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.functions.dates import parse_iso_date
from placetally.functions.numbers import whole_number
from placetally.schemas import StagedLayout

REJECTS_SCHEMA = "file_name string, line_no bigint, raw_line string, reason string"
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _typed(field, raw: Column) -> Column:
    if field.kind == "number":
        return whole_number(raw)
    if field.kind == "date":
        return parse_iso_date(raw)
    return raw


def _failure(field, raw: Column, typed: Column) -> Column:
    if field.kind == "text":
        return F.length(raw) > field.max_chars
    return raw.isNotNull() & typed.isNull()


def classify_lines(lines: DataFrame, layout: StagedLayout) -> DataFrame:
    """Parse numbered lines (``file_name, line_no, raw_line``) of a staged
    layout. Header lines are dropped; every other line comes out once, with its
    typed fields and ``reason`` (null when accepted)."""
    ddl = ", ".join(f"`{n}` STRING" for n in layout.names)
    parsed = lines.filter(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        "raw_line",
        F.from_csv(F.col("raw_line"), ddl, CSV_OPTIONS).alias("_f"),
    )
    raws = {f.name: F.col(f"_f.`{f.name}`") for f in layout.fields}
    typed = {f.name: _typed(f, raws[f.name]) for f in layout.fields}
    all_null = None
    for r in raws.values():
        all_null = r.isNull() if all_null is None else (all_null & r.isNull())
    reason = F.when(all_null, F.lit("all_null"))
    for f, label in zip(layout.fields, layout.reasons()[1:]):
        reason = reason.when(_failure(f, raws[f.name], typed[f.name]), F.lit(label))
    return parsed.select(
        "file_name",
        "line_no",
        "raw_line",
        *[typed[n].alias(n) for n in layout.names],
        reason.alias("reason"),
    )


def accepted_records(classified: DataFrame, layout: StagedLayout) -> DataFrame:
    """Accepted lines as ``file_name, line_no`` and the typed fields."""
    return classified.filter(F.col("reason").isNull()).select("file_name", "line_no", *layout.names)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines as ``file_name, line_no, raw_line, reason``."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "raw_line", "reason"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header, into a new folder.

    Values keep their edge spaces, quotes are doubled inside quoted fields,
    and nulls are written as empty fields, so that reading back with the load
    rules gives the same rows.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def scan_staged_csv(spark, paths, layout: StagedLayout) -> DataFrame:
    """Accepted records of staged CSV files (``file_name, line_no`` and the
    layout's typed fields), read with the load rules."""
    from placetally.sources.lines import read_lines

    return accepted_records(classify_lines(read_lines(spark, paths), layout), layout)


def quarantine_rejects(spark, paths, layout: StagedLayout) -> DataFrame:
    """Rejected lines of staged CSV files with the reason, for a quarantine
    output."""
    from placetally.sources.lines import read_lines

    return rejected_lines(classify_lines(read_lines(spark, paths), layout))
