"""The warehouse's catalog: its eight tables and four views over staged files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally import schemas
from placetally.plans.warehouse import StagedInputs, Warehouse
from placetally.sources.staged import accepted_records, classify_lines

#: View name and staged layout.
VIEWS = {
    "staged_state_geography": schemas.STATE_GEOGRAPHY,
    "staged_county_geography": schemas.COUNTY_GEOGRAPHY,
    "staged_population": schemas.POPULATION,
    "staged_records": schemas.DAILY,
}


def staged_views(inputs: StagedInputs) -> dict[str, DataFrame]:
    """The records that the load accepts from each staged file, registered as
    views of the session. They follow the files: nothing is stored. A view over
    a missing file has no rows."""
    views = {}
    for name, layout in VIEWS.items():
        lines = getattr(inputs, layout.name)
        if lines is None:
            lines = inputs.mortality.sparkSession.createDataFrame([], "file_name string, line_no bigint, raw_line string")
        views[name] = accepted_records(classify_lines(lines, layout), layout).select(*layout.names)
        views[name].createOrReplaceTempView(name)
    return views


def describe(w: Warehouse, views: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table and view: ``object_name, column_no,
    column_name, max_chars, nullable, row_count``."""
    described = []
    for spec in schemas.WAREHOUSE_TABLES:
        columns = [(no, c.name, c.max_chars, c.nullable) for no, c in enumerate(spec.columns, 1)]
        described.append((spec.name, columns, w.table(spec.name)))
    for name, layout in VIEWS.items():
        described.append((name, [(no, f.name, f.max_chars, True) for no, f in enumerate(layout.fields, 1)], views[name]))
    parts = []
    for name, columns, rows in described:
        listed = F.array(*(F.struct(*map(F.lit, column)) for column in columns))
        typed = listed.cast("array<struct<column_no:int,column_name:string,max_chars:int,nullable:boolean>>")
        parts.append(rows.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("object_name"), F.inline(typed), "row_count"))
    return reduce(DataFrame.unionByName, parts).select("object_name", "column_no", "column_name", "max_chars", "nullable", "row_count")
