"""Table specifications of the warehouse and the staged file layouts.

Each warehouse column carries its Spark type, its character limit (counted in
Unicode characters) and whether it may be null; each table carries its primary
key. Spark's Parquet tables do not enforce keys or limits, so the quality
checks in ``operators.quality`` read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    max_chars: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, _TYPES[c.type], c.nullable) for c in self.columns]
        )


def schema_of(*cols: tuple[str, str]) -> T.StructType:
    """A nullable schema from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in cols])


REGIONS = TableSpec(
    "regions", (Col("regionid", "bigint"), Col("regionname", "string", 50)), ("regionid",)
)
DIVISIONS = TableSpec(
    "divisions",
    (Col("divisionid", "bigint"), Col("divisionname", "string", 50)),
    ("divisionid",),
)
STATES = TableSpec(
    "states",
    (Col("statefips", "string", 2), Col("statecode", "string", 2), Col("statename", "string", 50)),
    ("statefips",),
)
COUNTIES = TableSpec(
    "counties",
    (Col("statefips", "string", 2), Col("countyfips", "string", 5), Col("countyname", "string", 100)),
    ("statefips", "countyfips"),
)
BRIDGE = TableSpec(
    "bridge",
    (Col("regionid", "bigint"), Col("divisionid", "bigint"), Col("statefips", "string", 2)),
    ("regionid", "divisionid", "statefips"),
)
CENSUS = TableSpec(
    "census",
    (
        Col("statefips", "string", 2),
        Col("countyfips", "string", 5),
        Col("pop2010", "bigint"),
        Col("pop2019", "bigint"),
        Col("annual_avg_all_deaths", "double", nullable=True),
    ),
    ("statefips", "countyfips"),
)
_FACT_COLUMNS = (
    Col("statefips", "string", 2),
    Col("countyfips", "string", 5),
    Col("reportdate", "date"),
    Col("quantity", "bigint"),
    Col("loaddate", "timestamp", nullable=True),
)
CASES = TableSpec("cases", _FACT_COLUMNS, ("statefips", "countyfips", "reportdate"))
DEATHS = TableSpec("deaths", _FACT_COLUMNS, ("statefips", "countyfips", "reportdate"))
ERROR_LOG = TableSpec(
    "error_log",
    (
        Col("progname", "string", nullable=True),
        Col("progtime", "timestamp", nullable=True),
        Col("errcode", "string", nullable=True),
        Col("errmesg", "string", 250, nullable=True),
    ),
)

WAREHOUSE_TABLES = (REGIONS, DIVISIONS, STATES, COUNTIES, BRIDGE, CENSUS, CASES, DEATHS)
TABLES = {t.name: t for t in WAREHOUSE_TABLES + (ERROR_LOG,)}

# (child table, parent table, link columns) for the seven table links.
FOREIGN_KEYS = (
    ("counties", "states", ("statefips",)),
    ("bridge", "regions", ("regionid",)),
    ("bridge", "divisions", ("divisionid",)),
    ("bridge", "states", ("statefips",)),
    ("census", "counties", ("statefips", "countyfips")),
    ("cases", "counties", ("statefips", "countyfips")),
    ("deaths", "counties", ("statefips", "countyfips")),
)


@dataclass(frozen=True)
class Field:
    """A field of a staged CSV layout: ``text`` with a character limit,
    ``number`` (a whole number) or ``date`` (``yyyy-MM-dd``)."""

    name: str
    kind: str
    max_chars: int | None = None


@dataclass(frozen=True)
class StagedLayout:
    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        kinds = {"text": "string", "number": "bigint", "date": "date"}
        return schema_of(*[(f.name, kinds[f.kind]) for f in self.fields])

    def reasons(self) -> list[str]:
        """Reject reasons in the order they are tested."""
        out = ["all_null"]
        for f in self.fields:
            out.append(f"{f.name}_length" if f.kind == "text" else f.name)
        return out


STATE_GEOGRAPHY = StagedLayout(
    "state_geography",
    (
        Field("region", "number"),
        Field("regionname", "text", 30),
        Field("division", "number"),
        Field("divisionname", "text", 30),
        Field("statefips", "text", 2),
        Field("statename", "text", 30),
        Field("statecode", "text", 2),
    ),
)
COUNTY_GEOGRAPHY = StagedLayout(
    "county_geography",
    (Field("statefips", "text", 2), Field("countyfips", "text", 5), Field("countyname", "text", 100)),
)
POPULATION = StagedLayout(
    "population",
    (
        Field("statefips", "text", 2),
        Field("countyfips", "text", 5),
        Field("pop2010", "number"),
        Field("pop2019", "number"),
    ),
)
DAILY = StagedLayout(
    "daily",
    (
        Field("statefips", "text", 2),
        Field("countyfips", "text", 5),
        Field("reportdate", "date"),
        Field("quantity", "number"),
        Field("type", "text", 1),
    ),
)
