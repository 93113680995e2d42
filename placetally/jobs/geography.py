"""Geography jobs: staged state and county geography, lookups, population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import geography
from placetally.session import fresh_folder
from placetally.sources.tables import read_table
from placetally.jobs.context import write_staged


def _sheets(spark: SparkSession, folder: str):
    return read_table(spark, folder, "state_sheet"), read_table(spark, folder, "state_codes")


def _write_lookup(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    path = fresh_folder(spark, folder, f"lookup-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_state_geography(spark: SparkSession, folder: str) -> DataFrame:
    """One row per state with region, division and postal code; writes the
    staged state geography file and the state lookup table. Fails when a
    state name has no postal code."""
    sheet, codes = _sheets(spark, folder)
    rows = geography.build_state_geography(sheet, codes)
    write_staged(spark, folder, "state_geography", rows)
    _write_lookup(spark, folder, "states", geography.state_lookup(sheet, codes))
    return rows


def state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """State code to postal code, written as a lookup table."""
    return _write_lookup(spark, folder, "states", geography.state_lookup(*_sheets(spark, folder)))


def build_county_geography(spark: SparkSession, folder: str) -> DataFrame:
    """One row per county outside the territory; writes the staged county
    geography file and the county lookup table."""
    sheet = read_table(spark, folder, "county_sheet")
    rows = geography.build_county_geography(sheet)
    write_staged(spark, folder, "county_geography", rows)
    _write_lookup(spark, folder, "counties", geography.county_lookup(sheet))
    return rows


def county_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """County code to cleaned name, written as a lookup table."""
    return _write_lookup(spark, folder, "counties", geography.county_lookup(read_table(spark, folder, "county_sheet")))


def build_population(spark: SparkSession, folder: str) -> DataFrame:
    """Each county's 2010 count and 2019 estimate; writes the staged file."""
    rows = geography.build_population(read_table(spark, folder, "population_estimates"))
    write_staged(spark, folder, "population", rows)
    return rows


def orphan_hierarchy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of regions, divisions and states that matching drops."""
    return geography.orphan_hierarchy_rows(read_table(spark, folder, "state_sheet"))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys of the state geography with more than one value."""
    return geography.dimension_key_conflicts(geography.build_state_geography(*_sheets(spark, folder)))


def unknown_population_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Population rows of counties the county geography does not list."""
    return geography.unknown_population_counties(
        geography.build_population(read_table(spark, folder, "population_estimates")),
        geography.build_county_geography(read_table(spark, folder, "county_sheet")),
    )
