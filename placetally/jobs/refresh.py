"""Refreshes that begin with the raw inputs: feeds to staged files to warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally import schemas
from placetally.jobs import context
from placetally.plans import facts, feeds
from placetally.plans.compare import changed_rows
from placetally.plans.warehouse import Warehouse, run_data_load
from placetally.session import fresh_folder, lasting_folder
from placetally.sources.tables import read_table


def refresh_from_feeds(spark: SparkSession, folder: str, root: str, cases_feed: str = "cases_feed", deaths_feed: str = "deaths_feed") -> Warehouse:
    """Write the daily files of two feed tables and refresh the warehouse at
    ``root`` from them and the staged geography files."""
    daily = context.write_staged_files(spark, folder, {
        label: lambda table=table, label=label: feeds.daily_counts(
            spark, read_table(spark, folder, table), label, context.kept_columns(spark, folder, table)
        )
        for label, table in (("cases", cases_feed), ("deaths", deaths_feed))
    })
    run_data_load(spark, root, context.staged_inputs(spark, folder, daily))
    return Warehouse(spark, root)


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build every staged file from the raw sheets, population file and wide
    feeds, refresh a new warehouse from them, and serve the daily facts view
    (``county_daily_facts``) over it."""
    return facts.county_daily_facts(refresh_from_feeds(spark, folder, fresh_folder(spark, folder, "refresh")))


def live_warehouse_root(spark: SparkSession, folder: str) -> str:
    """Where the warehouse that follows the feed publications is stored."""
    return lasting_folder(spark, folder, "live-warehouse")


def live_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The daily facts as the last refresh from a publication left them; nothing is loaded."""
    return facts.county_daily_facts(Warehouse(spark, live_warehouse_root(spark, folder)))


def refresh_live_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the feeds from their earlier publication to the current one in one
    stored warehouse, and count per table what the second refresh changed.

    Both refreshes replace the same tables in place: until the second one is
    complete, readers see the first.
    """
    root = live_warehouse_root(spark, folder)
    before = refresh_from_feeds(spark, folder, root, "cases_feed_prior", "deaths_feed_prior")
    after = refresh_from_feeds(spark, folder, root)
    counts = [
        changed_rows(before.table(spec.name), after.table(spec.name), spec.key, ["loaddate"]).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in schemas.WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
