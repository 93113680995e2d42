"""Staged daily jobs: typed records, quarantine and checks of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import compare, staged
from placetally.plans.feeds import DAILY_CTE
from placetally.plans.warehouse import WAREHOUSE_CTE
from placetally.session import fresh_folder
from placetally.sources.tables import read_table
from placetally.jobs.context import daily_rows, warehouse


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_daily")


def scan_staged_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted staged daily records, typed."""
    return staged.scan_staged_daily(_lines(spark, folder))


def quarantine_staged_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected staged daily lines with their reason, written to a quarantine
    folder and read back from it."""
    path = fresh_folder(spark, folder, "quarantine-daily")
    staged.quarantine_staged_rejects(_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    return staged.reject_counts(_lines(spark, folder))


def late_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    return staged.late_staged_records(
        staged.scan_staged_daily(_lines(spark, folder)), warehouse(spark, folder).table("counties")
    )


def staged_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return staged.staged_key_conflicts(
        staged.scan_staged_daily(_lines(spark, folder)), warehouse(spark, folder).table("counties")
    )


def staged_feed_differences(spark: SparkSession, folder: str) -> DataFrame:
    """County-days where the staged load and the wide feeds disagree."""
    w = warehouse(spark, folder)
    loaded = compare.fact_rows(w.table("cases"), w.table("deaths"))
    return compare.staged_feed_differences(loaded, compare.feed_fact_rows(daily_rows(spark, folder, w.table("counties"))))


# DuckDB SQL stating what the staged-line checks return, over the input tables.
LATE_STAGED_RECORDS_SQL = WAREHOUSE_CTE + """SELECT file_name, line_no, statefips, countyfips, type, reportdate,
  CAST(latest - reportdate AS INTEGER) AS lag_days
FROM (SELECT a.*, max(reportdate) OVER (PARTITION BY file_name, statefips, countyfips, type ORDER BY line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM daily_accepted a
      WHERE EXISTS (SELECT 1 FROM counties k WHERE k.statefips = a.statefips AND k.countyfips = a.countyfips))
WHERE latest > reportdate"""

STAGED_KEY_CONFLICTS_SQL = WAREHOUSE_CTE + """SELECT CASE type WHEN 'c' THEN 'cases' ELSE 'deaths' END AS table_name,
  statefips, countyfips, reportdate, count(*) AS record_count,
  count(DISTINCT quantity) = 1 AND count(quantity) = count(*) AS quantities_agree
FROM daily_accepted a
WHERE type IN ('c', 'd')
  AND EXISTS (SELECT 1 FROM counties k WHERE k.statefips = a.statefips AND k.countyfips = a.countyfips)
GROUP BY ALL HAVING count(*) >= 2"""

STAGED_FEED_DIFFERENCES_SQL = WAREHOUSE_CTE.rstrip() + ",\n" + DAILY_CTE + """,
loaded AS (
  SELECT 'cases' AS table_name, statefips, countyfips, reportdate, quantity FROM cases
  UNION ALL SELECT 'deaths', statefips, countyfips, reportdate, quantity FROM deaths),
feed_rows AS (
  SELECT DISTINCT CASE a.type WHEN 'c' THEN 'cases' ELSE 'deaths' END AS table_name,
         a.statefips, a.countyfips, a.reportdate, a.quantity
  FROM daily a
  WHERE a.type IN ('c', 'd')
    AND EXISTS (SELECT 1 FROM counties k WHERE k.statefips = a.statefips AND k.countyfips = a.countyfips)),
joined AS (
  SELECT coalesce(l.table_name, f.table_name) AS table_name, coalesce(l.statefips, f.statefips) AS statefips,
         coalesce(l.countyfips, f.countyfips) AS countyfips, coalesce(l.reportdate, f.reportdate) AS reportdate,
         l.quantity AS staged_quantity, f.quantity AS feed_quantity
  FROM loaded l FULL OUTER JOIN feed_rows f
    ON l.table_name = f.table_name AND l.statefips = f.statefips AND l.countyfips = f.countyfips
   AND l.reportdate = f.reportdate)
SELECT table_name, statefips, countyfips, reportdate, staged_quantity, feed_quantity FROM (
  SELECT *, count(feed_quantity) OVER (PARTITION BY table_name, statefips, countyfips, reportdate) AS n FROM joined)
WHERE staged_quantity IS NULL OR feed_quantity IS NULL OR n > 1 OR staged_quantity <> feed_quantity"""
