"""Warehouse jobs: the eight load steps, the full refresh and its resumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.plans import schema as schema_plan
from placetally.plans import warehouse as plan
from placetally.plans.compare import fact_rows, feed_fact_rows
from placetally.plans.compare import upsert_daily_facts as upsert_daily_facts_into
from placetally.plans.feeds import DAILY_CTE
from placetally.jobs import context


def _step(spark: SparkSession, folder: str, *steps: str) -> plan.Warehouse:
    """A private warehouse with the named steps (and nothing else) run."""
    return context.private_steps(spark, folder, [plan.STEP_NAMES.index(s) + 1 for s in steps])


def load_regions(spark: SparkSession, folder: str) -> DataFrame:
    return _step(spark, folder, "load_regions").table("regions")


def load_divisions(spark: SparkSession, folder: str) -> DataFrame:
    return _step(spark, folder, "load_divisions").table("divisions")


def load_states(spark: SparkSession, folder: str) -> DataFrame:
    return _step(spark, folder, "load_states").table("states")


def load_counties(spark: SparkSession, folder: str) -> DataFrame:
    return _step(spark, folder, "load_counties").table("counties")


def load_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return _step(spark, folder, "load_bridge").table("bridge")


def load_cases_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and deaths of known counties, tagged with their table."""
    w = _step(spark, folder, "load_counties", "load_cases_deaths")
    cols = ["statefips", "countyfips", "reportdate", "quantity", "loaddate"]
    return w.table("cases").select(F.lit("cases").alias("table_name"), *cols).unionByName(
        w.table("deaths").select(F.lit("deaths").alias("table_name"), *cols)
    )


def load_population(spark: SparkSession, folder: str) -> DataFrame:
    return _step(spark, folder, "load_counties", "load_population").table("census")


def update_average_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return _step(spark, folder, "load_counties", "load_population", "update_average_deaths").table("census")


def run_data_load(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse of ``folder`` in place from the staged files; one
    row per step. Later jobs, of this session and others, read its tables."""
    return context.refresh(spark, folder)[1]


def resume_data_load(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the refresh of the warehouse of ``folder`` that stopped, in this
    session or an earlier one. If none did, the steps of the last one are
    returned and nothing is redone."""
    return context.refresh(spark, folder, resume=True)[1]


def create_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Start the warehouse of ``folder`` afresh, in a fork: its eight tables
    empty, the error log kept, and the four views over the staged files
    recreated. One row per column of each."""
    w = context.forked_warehouse(spark, folder, "fresh-schema")
    w.create_schema()
    return schema_plan.describe(w, schema_plan.staged_views(context.staged_inputs(spark, folder)))


def upsert_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the daily counts of the wide feeds (known counties only) into the
    cases and deaths tables loaded from the staged files, in a fork of the
    warehouse; returns every row of both tables afterwards. A merge that is
    refused is logged in its error log and leaves both tables as they were."""
    w = context.forked_warehouse(spark, folder, "merge")
    source = feed_fact_rows(context.daily_rows(spark, folder, w.table("counties")))
    if not upsert_daily_facts_into(w, source):
        w.log_error(plan.new_run_id(), 0, "upsert_daily_facts", "SOURCE_KEY_CONFLICT", "a fact key of the feeds has two different quantities")
    return fact_rows(w.table("cases"), w.table("deaths"))


# DuckDB SQL stating what the merge returns, over the input tables.
UPSERT_DAILY_FACTS_SQL = plan.WAREHOUSE_CTE.rstrip() + ",\n" + DAILY_CTE + """,
source AS (
  SELECT DISTINCT CASE a.type WHEN 'c' THEN 'cases' ELSE 'deaths' END AS table_name,
         a.statefips, a.countyfips, a.reportdate, a.quantity
  FROM daily a
  WHERE a.type IN ('c', 'd')
    AND EXISTS (SELECT 1 FROM counties k WHERE k.statefips = a.statefips AND k.countyfips = a.countyfips)),
conflict AS (
  SELECT EXISTS (SELECT 1 FROM source GROUP BY table_name, statefips, countyfips, reportdate HAVING count(*) > 1) AS yes),
target AS (
  SELECT 'cases' AS table_name, statefips, countyfips, reportdate, quantity FROM cases
  UNION ALL SELECT 'deaths', statefips, countyfips, reportdate, quantity FROM deaths)
SELECT coalesce(s.table_name, t.table_name) AS table_name, coalesce(s.statefips, t.statefips) AS statefips,
       coalesce(s.countyfips, t.countyfips) AS countyfips, coalesce(s.reportdate, t.reportdate) AS reportdate,
       coalesce(s.quantity, t.quantity) AS quantity
FROM target t FULL OUTER JOIN source s
  ON s.table_name = t.table_name AND s.statefips = t.statefips AND s.countyfips = t.countyfips
 AND s.reportdate = t.reportdate
WHERE NOT (SELECT yes FROM conflict)
UNION ALL
SELECT * FROM target WHERE (SELECT yes FROM conflict)"""
