"""Spreadsheet workbooks (``.xlsx``) landed in a folder, as row-numbered cells.

A workbook is a zip archive of XML parts and cannot be split, so the work is
parallel across files: ``binaryFile`` reads each workbook as one row, a small
Arrow-batched pandas UDF takes its first worksheet and its shared strings out
of the archive, and Spark's ``from_xml`` parses both in the JVM. Each sheet
row becomes one output row with cells ``a``, ``b``, ... as text (null for an
omitted cell) and its 1-based ``row_no``, the form the geography jobs read.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SHARED_STRINGS = (
    "si ARRAY<STRUCT<t: STRUCT<_VALUE: STRING>, r: ARRAY<STRUCT<t: STRUCT<_VALUE: STRING>>>>>"
)
WORKSHEET = (
    "sheetData STRUCT<row: ARRAY<STRUCT<_r: BIGINT, c: ARRAY<STRUCT<_r: STRING, _t: STRING, v: STRING, "
    "`is`: STRUCT<t: STRUCT<_VALUE: STRING>>>>>>>"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}


def _unzip_udf():
    """The pandas UDF taking each workbook's first sheet and shared strings out
    of its archive. Defined in a function so that it travels to the Python
    workers by value, with nothing to import there but the standard library
    and pandas."""

    def first_sheet_path(archive) -> str:
        import re

        names = set(archive.namelist())
        try:
            workbook = archive.read("xl/workbook.xml").decode("utf-8")
            rels = archive.read("xl/_rels/workbook.xml.rels").decode("utf-8")
            rid = re.search(r"<sheet\b[^>]*\br:id=\"([^\"]+)\"", workbook).group(1)
            for rel in re.findall(r"<Relationship\b[^>]*>", rels):
                if f'Id="{rid}"' in rel:
                    path = re.search(r"\bTarget=\"([^\"]+)\"", rel).group(1).lstrip("/")
                    path = path if path.startswith("xl/") else f"xl/{path}"
                    if path in names:
                        return path
        except (KeyError, AttributeError):
            pass
        return sorted(n for n in names if re.fullmatch(r"xl/worksheets/sheet\d+\.xml", n))[0]

    def unzip(content: pd.Series) -> pd.DataFrame:
        import io
        import zipfile

        sheets, strings = [], []
        for blob in content:
            with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                sheets.append(archive.read(first_sheet_path(archive)).decode("utf-8"))
                shared = "xl/sharedStrings.xml"
                strings.append(archive.read(shared).decode("utf-8") if shared in archive.namelist() else None)
        return pd.DataFrame({"sheet": sheets, "strings": strings})

    return pandas_udf(unzip, "struct<sheet:string,strings:string>")


def scan_workbooks(spark: SparkSession, folder: str, columns: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """The first sheet of every workbook in ``folder``: ``file_name, row_no``
    and the cell text of the sheet ``columns`` asked for by their letters, such
    as ``["A", "B", "AA"]``, in lower-case columns of the same names."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    parts = files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        _unzip_udf()("content").alias("x"),
    )
    parsed = parts.select(
        "file_name",
        F.from_xml("x.sheet", WORKSHEET, XML_OPTIONS).alias("ws"),
        F.from_xml(F.coalesce("x.strings", F.lit("<sst></sst>")), SHARED_STRINGS, XML_OPTIONS).alias("sst"),
    )
    strings = F.transform(
        "sst.si",
        lambda s: F.coalesce(s["t"]["_VALUE"], F.array_join(F.transform(s["r"], lambda r: r["t"]["_VALUE"]), "")),
    )
    rows = parsed.select("file_name", strings.alias("strings"), F.inline("ws.sheetData.row"))

    def value(cell):
        return (
            F.when(cell["_t"] == "s", F.try_element_at(F.col("strings"), cell["v"].try_cast("int") + 1))
            .when(cell["_t"] == "inlineStr", cell["is"]["t"]["_VALUE"])
            .otherwise(cell["v"])
        )

    cells = [
        F.try_element_at(
            F.transform(F.filter("c", lambda c: F.regexp_extract(c["_r"], "^([A-Z]+)", 1) == letter), value),
            F.lit(1),
        ).alias(letter.lower())
        for letter in map(str.upper, columns)
    ]
    return rows.select("file_name", F.col("_r").alias("row_no"), *cells)
