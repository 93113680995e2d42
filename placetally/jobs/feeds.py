"""Feed jobs: daily counts from the wide cumulative feeds and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import estimates, feeds, geography, revisions
from placetally.schemas import DAILY
from placetally.sources.tables import read_table
from placetally.jobs.context import daily_rows, kept_columns, write_staged

FEEDS = (("cases_feed", "cases"), ("deaths_feed", "deaths"))


def _each_feed(spark: SparkSession, folder: str, build) -> DataFrame:
    parts = [
        build(spark, read_table(spark, folder, table), feeds.measure_tag(label), kept_columns(spark, folder, table))
        for table, label in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def build_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily increments of the case feed, tagged ``c``; writes the daily file."""
    rows = feeds.daily_counts(
        spark, read_table(spark, folder, "cases_feed"), "cases", kept_columns(spark, folder, "cases_feed")
    )
    return _read_daily(spark, [write_staged(spark, folder, "daily-cases", rows)])


def _read_daily(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Written daily files read back as one typed table."""
    return spark.read.schema(DAILY.schema).option("header", True).option("escape", '"').csv(paths)


def ingest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Daily increments of both feeds: one daily file per feed, read back as
    one table."""
    paths = [
        write_staged(
            spark, folder, f"daily-{label}",
            feeds.daily_counts(spark, read_table(spark, folder, table), label, kept_columns(spark, folder, table)),
        )
        for table, label in FEEDS
    ]
    return _read_daily(spark, paths)


def incomplete_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _each_feed(spark, folder, feeds.incomplete_feed_rows)


def empty_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _each_feed(spark, folder, feeds.empty_feed_dates)


def repeated_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _each_feed(spark, folder, feeds.repeated_feed_keys)


def feed_date_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _each_feed(spark, folder, feeds.feed_date_headers)


def negative_daily_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.negative_daily_corrections(daily_rows(spark, folder))


def _county_geography(spark: SparkSession, folder: str) -> DataFrame:
    return geography.build_county_geography(read_table(spark, folder, "county_sheet"))


def unknown_feed_counties(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.unknown_feed_counties(daily_rows(spark, folder), _county_geography(spark, folder))


def one_feed_county_days(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.one_feed_county_days(daily_rows(spark, folder), _county_geography(spark, folder))


def feed_state_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_state_daily_totals(daily_rows(spark, folder))


def feed_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily facts straight from the feeds and sheets, served as a view."""
    counties = _county_geography(spark, folder)
    facts = feeds.feed_daily_facts(
        daily_rows(spark, folder, counties),
        counties,
        geography.build_state_geography(
            read_table(spark, folder, "state_sheet"), read_table(spark, folder, "state_codes")
        ),
    )
    facts.createOrReplaceTempView("feed_daily_facts")
    return facts


def feed_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the current publication of each feed changed in the earlier one."""
    parts = [
        revisions.feed_revisions(spark, read_table(spark, folder, f"{table}_prior"), read_table(spark, folder, table), label)
        for table, label in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def balanced_county_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, never negative daily counts per county from both feeds."""
    counties = _county_geography(spark, folder)
    parts = [
        estimates.balanced_county_counts(spark, read_table(spark, folder, table), label, counties, kept_columns(spark, folder, table))
        for table, label in FEEDS
    ]
    return parts[0].unionByName(parts[1])


def nowcast_recent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest days of both feeds, with an estimate of their final counts."""
    counties = _county_geography(spark, folder)
    parts = []
    for table, label in FEEDS:
        names = (f"{table}_prior", table)
        earlier, later = (read_table(spark, folder, name) for name in names)
        kept = tuple(kept_columns(spark, folder, name) for name in names)
        parts.append(estimates.nowcast_recent_counts(spark, earlier, later, label, counties, kept))
    return parts[0].unionByName(parts[1])
