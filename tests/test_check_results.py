"""The checks of a warehouse find what is wrong with it, row by row."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from placetally import schemas
from placetally.plans import checks, facts
from placetally.plans.staged import staged_key_conflicts
from placetally.plans.warehouse import Warehouse

DAY, NEXT = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
LONG = "x" * 101

# Made-up tables with faults that a load would refuse: a repeated region, a
# division without an id, orphans on most links, and names over their limit.
TABLES = {
    "regions": [(1, "North"), (1, "North again")],
    "divisions": [(10, "Upper"), (None, "Nameless")],
    "states": [("01", "AA", "Alpha"), ("02", None, "Beta")],
    "counties": [("01", "01001", "One"), ("01", "01003", LONG), ("09", "09001", "Orphan"), ("01", "01005", "No deaths"), ("01", "01007", "Silent")],
    "bridge": [(1, 10, "01"), (2, 10, "01"), (1, 11, "03")],
    "census": [("01", "01001", 5, 6, 1.5), ("01", "01003", 7, 8, None), ("01", "01999", 1, 2, None)],
    "cases": [("01", "01001", DAY, 3, None), ("01", "01001", DAY, 4, None), ("01", "01003", DAY, 1, None), ("01", "01005", DAY, 1, None)],
    "deaths": [("01", "01001", DAY, 0, None), ("01", "01003", DAY, None, None), ("02", "02001", NEXT, 1, None)],
}


@pytest.fixture(scope="module")
def faulty(spark) -> Warehouse:
    w = Warehouse(spark, tempfile.mkdtemp(prefix="faulty-"))
    for name, rows in TABLES.items():
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.TABLES[name].schema)
        w.tables.replace(name, spark.createDataFrame(rows, columns))
    return w


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_primary_keys(faulty):
    assert found(checks.check_primary_keys(faulty)) == [
        ("cases", "01|01001|2024-01-01", 2), ("divisions", "", 1), ("regions", "1", 2),
    ]


def test_foreign_keys(faulty):
    assert found(checks.check_foreign_keys(faulty)) == [
        ("bridge", "divisions", "11"), ("bridge", "regions", "2"), ("bridge", "states", "03"), ("census", "counties", "01|01999"),
        ("counties", "states", "09"), ("deaths", "counties", "02|02001"),
    ]


def test_column_limits(faulty):
    faulty.log_error("run", 1, "step", "code", "m" * 400)
    assert found(checks.check_column_limits(faulty)) == [
        ("counties", "countyname", "01|01003", "too_long", 101), ("deaths", "quantity", "01|01003|2024-01-01", "null", None),
        ("divisions", "divisionid", "", "null", None), ("states", "statecode", "02", "null", None),
    ]


def test_counties_without_facts(faulty):
    """A county of an unknown state isn't part of the geography."""
    missing = facts.counties_without_facts(faulty, facts.county_daily_facts(faulty, None))
    assert found(missing) == [("01", "01005", "No deaths", True, False), ("01", "01007", "Silent", False, False)]


def test_census_without_mortality(spark, faulty):
    mortality = spark.createDataFrame([("01", "01003", None), ("01", "01003", None), ("01", "01001", 4)], "statefips string, countyfips string, deaths bigint")
    assert found(facts.census_without_mortality(faulty.table("census"), mortality)) == [("01", "01003", 8, 2), ("01", "01999", 2, 0)]


def test_staged_key_conflicts(spark, faulty):
    rows = [("01001", DAY, 3, "c"), ("01001", DAY, 3, "c"), ("01001", DAY, 3, "d"), ("01003", DAY, 1, "d"), ("01003", DAY, 2, "d"),
            ("01003", NEXT, None, "d"), ("01003", NEXT, 2, "d"), ("01998", DAY, 1, "c"), ("01998", DAY, 2, "c")]
    records = spark.createDataFrame([("01", *row) for row in rows], "statefips string, countyfips string, reportdate date, quantity bigint, type string")
    assert found(staged_key_conflicts(records, faulty.table("counties"))) == [
        ("cases", "01", "01001", DAY, 2, True), ("deaths", "01", "01003", DAY, 2, False), ("deaths", "01", "01003", NEXT, 2, False),
    ]
