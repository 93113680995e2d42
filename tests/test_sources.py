"""Readers of landed files: CSV feeds and population files, numbered lines,
and workbooks."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from placetally.plans.feeds import daily_counts
from placetally.plans.geography import build_population
from placetally.sources.csv_files import read_population_csv, read_wide_feed_csv
from placetally.sources.lines import read_lines
from placetally.sources.workbooks import scan_workbooks


def write(folder: str, name: str, text: str, encoding: str = "utf-8") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as out:
        out.write(text)
    return path


def test_wide_feed_csv_to_daily_counts(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    # Made-up feed: an empty date column, a correction, a missing cell, a
    # missing name, and the unallocated row with code 0.
    path = write(folder, "cases.csv", (
        "countyFIPS,County Name,State,stateFIPS,1/22/20,1/23/20,1/24/20,1/25/20,1/26/20\n"
        "0,Statewide Unallocated,IA,19,0,1,,1,2\n"
        "19141,O'Brien County,IA,19,5,8,,7,12\n"
        "22001,Acadia Parish,LA,22,0,0,,4,4\n"
        "24033,Prince George's County,MD,24,1,,,3,4\n"
        "11001,,DC,11,1,1,,1,1\n"
    ))
    rows = daily_counts(spark, read_wide_feed_csv(spark, path), "cases").collect()
    got = sorted((r.countyfips, r.reportdate.day, r.quantity) for r in rows)
    assert got == sorted([
        ("00000", 22, 0), ("00000", 23, 1), ("00000", 25, 0), ("00000", 26, 1),
        ("19141", 22, 5), ("19141", 23, 3), ("19141", 25, -1), ("19141", 26, 5),
        ("22001", 22, 0), ("22001", 23, 0), ("22001", 25, 4), ("22001", 26, 0),
    ])
    assert {r.type for r in rows} == {"c"} and {r.reportdate.year for r in rows} == {2020}


def test_latin1_population_csv(spark):
    folder = tempfile.mkdtemp(prefix="pop-")
    path = write(folder, "pop.csv", (
        "SUMLEV,REGION,DIVISION,STATE,COUNTY,CTYNAME,CENSUS2010POP,POPESTIMATE2019\n"
        "040,2,4,19,000,Iowa,3000,3100\n"
        "050,4,8,35,013,Doña Ana County,200,210\n"
    ), encoding="latin-1")
    raw = read_population_csv(spark, path)
    assert raw.filter(F.col("COUNTY") == "013").first()["CTYNAME"] == "Doña Ana County"
    assert [tuple(r) for r in build_population(raw).collect()] == [("35", "35013", 200, 210)]


def test_numbered_lines_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    text = "".join(f"line {i}\n" if i % 7 else "\n" for i in range(1, 5001))
    write(folder, "a.csv", text)
    write(folder, "b.csv", "h\nx\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, folder)
        a = {r.line_no: r.raw_line for r in got.filter(F.col("file_name") == "a.csv").collect()}
        assert len(a) == 5000 and a[1] == "line 1" and a[7] == "" and a[5000] == "line 5000"
        assert all(a[i] == (f"line {i}" if i % 7 else "") for i in range(1, 5001))
        assert sorted((r.line_no, r.raw_line) for r in got.filter(F.col("file_name") == "b.csv").collect()) == [
            (1, "h"), (2, "x")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _workbook(rows: dict[int, list]) -> bytes:
    """A tiny made-up workbook: shared strings, an inline string, a number and
    omitted cells."""
    strings = ["Region code", "  Rilmonzel Region ", "00"]
    cells = []
    for r, values in rows.items():
        xs = []
        for i, v in enumerate(values):
            ref = f"{chr(65 + i)}{r}"
            if v is None:
                continue
            if isinstance(v, int):
                xs.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif v in strings:
                xs.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            else:
                xs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        cells.append(f'<row r="{r}">{"".join(xs)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(cells)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(
            f'<si><t xml:space="preserve">{s}</t></si>' for s in strings) + "</sst>")
    return buffer.getvalue()


def test_workbook_cells(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    with open(os.path.join(folder, "states.xlsx"), "wb") as out:
        out.write(_workbook({1: ["Region code"], 3: [1, 0, "00", "  Rilmonzel Region "], 4: [None, 2, None, "Iowa", None, None, None, "last"]}))
    rows = {r.row_no: r for r in scan_workbooks(spark, folder, ["A", "B", "C", "D", "H"]).collect()}
    assert set(rows) == {1, 3, 4}
    assert (rows[3].a, rows[3].b, rows[3].c, rows[3].d) == ("1", "0", "00", "  Rilmonzel Region ")
    assert (rows[4].a, rows[4].b, rows[4].d, rows[4].h) == (None, "2", "Iowa", "last")
    assert rows[1].file_name == "states.xlsx"


def test_staged_csv_scan_and_quarantine(spark):
    from placetally.schemas import DAILY
    from placetally.sources.staged import quarantine_rejects, scan_staged_csv

    folder = tempfile.mkdtemp(prefix="staged-")
    # Made-up staged file with a quoted record, a short record and damaged lines.
    write(folder, "casesout_000.csv", (
        "statefips,countyfips,reportdate,quantity,type\n"
        '"19","19141",2020-02-01,3,c\n'
        "19,19141,2020-02-02,3\n"
        ",,,,\n"
        "19,19141,2020-02-30,3,c\n"
        "19,19141,2020-02-01,many,c\n"
        "190,19141,2020-02-01,3,c\n"
        "19,19141,2020-02-03,2,cc\n"
    ))
    accepted = sorted((r.line_no, r.statefips, r.reportdate.day, r.quantity, r.type)
                      for r in scan_staged_csv(spark, folder, DAILY).collect())
    assert accepted == [(2, "19", 1, 3, "c"), (3, "19", 2, 3, None)]
    reasons = sorted((r.line_no, r.reason) for r in quarantine_rejects(spark, folder, DAILY).collect())
    assert reasons == [(4, "all_null"), (5, "reportdate"), (6, "quantity"), (7, "statefips_length"), (8, "type_length")]


def test_drop_empty_columns(spark):
    from placetally.operators.projection import drop_empty_columns

    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "k int, e string, v string")
    assert drop_empty_columns(df).columns == ["k", "v"]
    assert drop_empty_columns(df, ["v"]).columns == ["k", "e", "v"]


def test_create_schema_gives_empty_tables(spark):
    from placetally.plans.warehouse import Warehouse

    w = Warehouse(spark, tempfile.mkdtemp(prefix="schema-"))
    w.create_schema()
    assert w.table("cases").count() == 0 and w.table("counties").columns == ["statefips", "countyfips", "countyname"]
