"""Staged daily lines: typed records, rejects, and checks of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions import sql_text as _S
from placetally.operators.joins import semi_join_known_keys
from placetally.schemas import DAILY
from placetally.sources.staged import accepted_records, classify_lines, rejected_lines

KEYS = ["statefips", "countyfips"]


def classify_daily(lines: DataFrame) -> DataFrame:
    return classify_lines(lines, DAILY)


def scan_staged_daily(lines: DataFrame) -> DataFrame:
    """Accepted daily records: ``file_name, line_no, statefips, countyfips,
    reportdate, quantity, type``."""
    return accepted_records(classify_daily(lines), DAILY)


def quarantine_staged_rejects(lines: DataFrame) -> DataFrame:
    """Rejected daily lines with the first failing test as ``reason``."""
    return rejected_lines(classify_daily(lines))


def reject_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with the file's number of
    non-header lines. One aggregation pass; the per-file total comes from a
    window over the small aggregate."""
    counted = classify_daily(lines).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_file = Window.partitionBy("file_name")
    return (
        counted.withColumn("lines", F.sum("n").over(per_file))
        .filter(F.col("reason").isNotNull())
        .select("file_name", "reason", F.col("n").alias("rejected"), "lines")
    )


def known_records(records: DataFrame, counties: DataFrame) -> DataFrame:
    return semi_join_known_keys(records, counties, KEYS)


# Lines of one file, county and measure are split into blocks of this many
# line numbers, so no task holds more than one block however often a file
# repeats a county.
LATE_BLOCK_LINES = 4096


def late_staged_records(records: DataFrame, counties: DataFrame) -> DataFrame:
    """Accepted records of known counties that come after a later-dated record
    of the same county and measure in the same file, with how many days late.

    The latest earlier date of a line is the greater of the latest date in
    the earlier blocks of its group (a prefix maximum over a small table of
    per-block maxima) and the running maximum before it in its own block.
    """
    group = ["file_name", "statefips", "countyfips", "type"]
    known = known_records(records, counties).withColumn(
        "_block", F.floor(F.col("line_no") / F.lit(LATE_BLOCK_LINES))
    )
    block_max = known.groupBy(*group, "_block").agg(F.max("reportdate").alias("_block_max"))
    earlier_blocks = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*group, "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    earlier_lines = (
        Window.partitionBy(*group, "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    in_block = known.withColumn("_in_block", F.max("reportdate").over(earlier_lines))
    keys = [*group, "_block"]
    joined = in_block.join(prefix, [in_block[k].eqNullSafe(prefix[k]) for k in keys]).select(
        *[in_block[c] for c in in_block.columns], prefix["_before_block"]
    )
    latest = F.greatest("_in_block", "_before_block")
    return (
        joined.withColumn("_latest", latest)
        .filter(F.col("_latest") > F.col("reportdate"))
        .select(
            "file_name", "line_no", "statefips", "countyfips", "type", "reportdate",
            F.datediff("_latest", "reportdate").cast("int").alias("lag_days"),
        )
    )


def table_of_type() -> F.Column:
    return F.when(F.col("type") == "c", "cases").when(F.col("type") == "d", "deaths")


def staged_key_conflicts(records: DataFrame, counties: DataFrame) -> DataFrame:
    """Fact keys of known counties held by two or more accepted records, and
    whether their quantities agree."""
    routed = known_records(records, counties).withColumn("table_name", table_of_type())
    return (
        routed.filter(F.col("table_name").isNotNull())
        .groupBy("table_name", "statefips", "countyfips", "reportdate")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count("quantity").alias("_with_quantity"),
            F.count_distinct("quantity").alias("_quantities"),
        )
        .filter(F.col("record_count") >= 2)
        .select(
            "table_name", "statefips", "countyfips", "reportdate", "record_count",
            ((F.col("_quantities") == 1) & (F.col("_with_quantity") == F.col("record_count"))).alias(
                "quantities_agree"
            ),
        )
    )


# DuckDB SQL stating what the staged daily jobs return, over the input tables.
def _field(i: int) -> str:
    return _S.csv_field("raw_line", i)


DAILY_CLASSIFIED_CTE = f"""daily_fields AS (
  SELECT file_name, line_no, raw_line, {_field(1)} AS f1, {_field(2)} AS f2, {_field(3)} AS f3,
         {_field(4)} AS f4, {_field(5)} AS f5
  FROM staged_daily WHERE line_no > 1),
daily_classified AS (
  SELECT file_name, line_no, raw_line, f1 AS statefips, f2 AS countyfips, {_S.iso_date('f3')} AS reportdate,
         {_S.whole('f4')} AS quantity, f5 AS type,
         CASE WHEN f1 IS NULL AND f2 IS NULL AND f3 IS NULL AND f4 IS NULL AND f5 IS NULL THEN 'all_null'
              WHEN length(f1) > 2 THEN 'statefips_length'
              WHEN length(f2) > 5 THEN 'countyfips_length'
              WHEN f3 IS NOT NULL AND {_S.iso_date('f3')} IS NULL THEN 'reportdate'
              WHEN f4 IS NOT NULL AND {_S.whole('f4')} IS NULL THEN 'quantity'
              WHEN length(f5) > 1 THEN 'type_length' END AS reason
  FROM daily_fields),
daily_accepted AS (
  SELECT file_name, line_no, statefips, countyfips, reportdate, quantity, type FROM daily_classified WHERE reason IS NULL)"""

SCAN_STAGED_DAILY_SQL = f"WITH {DAILY_CLASSIFIED_CTE}\nSELECT * FROM daily_accepted"

QUARANTINE_STAGED_REJECTS_SQL = (
    f"WITH {DAILY_CLASSIFIED_CTE}\nSELECT file_name, line_no, raw_line, reason FROM daily_classified WHERE reason IS NOT NULL"
)

REJECT_COUNTS_SQL = f"WITH {DAILY_CLASSIFIED_CTE}\n" + """SELECT file_name, reason, rejected, lines FROM (
  SELECT file_name, reason, count(*) AS rejected,
         CAST(sum(count(*)) OVER (PARTITION BY file_name) AS BIGINT) AS lines
  FROM daily_classified GROUP BY file_name, reason) WHERE reason IS NOT NULL"""
