"""Jobs over the refreshed warehouse: the facts view and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import checks, curves, epidemics, facts, forecasts
from placetally.session import fresh_folder
from placetally.sources.tables import read_table
from placetally.jobs.context import warehouse


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_daily_facts(warehouse(spark, folder), None)


def county_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cases and deaths per county with region, division and state,
    registered as the view ``county_daily_facts``."""
    return facts.county_daily_facts(warehouse(spark, folder))


def county_daily_facts_full(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_daily_facts_full(warehouse(spark, folder))


def county_geography_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_geography_dimension(warehouse(spark, folder))


def national_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.national_daily_totals(_facts(spark, folder))


def state_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.state_daily_totals(_facts(spark, folder))


def region_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.region_daily_totals(_facts(spark, folder))


def county_cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_cumulative_totals(_facts(spark, folder))


def county_seven_day_average(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_seven_day_average(_facts(spark, folder))


def county_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_monthly_totals(_facts(spark, folder))


def county_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_weekly_totals(_facts(spark, folder))


def county_case_fatality(spark: SparkSession, folder: str) -> DataFrame:
    return facts.county_case_fatality(_facts(spark, folder))


def county_per_capita_totals(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return facts.county_per_capita_totals(facts.county_daily_facts(w, None), w.table("census"))


def top_counties_by_death_rate(spark: SparkSession, folder: str) -> DataFrame:
    return facts.top_counties_by_death_rate(county_per_capita_totals(spark, folder))


def reported_vs_all_cause_deaths(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return facts.reported_vs_all_cause_deaths(facts.county_daily_facts(w, None), w.table("census"))


def counties_without_facts(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return facts.counties_without_facts(w, facts.county_daily_facts(w, None))


def census_without_mortality(spark: SparkSession, folder: str) -> DataFrame:
    return facts.census_without_mortality(
        warehouse(spark, folder).table("census"), read_table(spark, folder, "mortality")
    )


def county_trailing_case_fatality(spark: SparkSession, folder: str) -> DataFrame:
    return epidemics.county_trailing_case_fatality(epidemics.county_days(warehouse(spark, folder)))


def high_transmission_periods(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return epidemics.high_transmission_periods(epidemics.county_days(w), w.table("census"))


def state_case_death_lag(spark: SparkSession, folder: str) -> DataFrame:
    return epidemics.state_case_death_lag(state_daily_totals(spark, folder))


def county_reproduction_number(spark: SparkSession, folder: str) -> DataFrame:
    return epidemics.county_reproduction_number(epidemics.county_days(warehouse(spark, folder)))


def forecast_county_cases(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_county_cases(epidemics.county_days(warehouse(spark, folder)))


def cluster_county_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Counties grouped by the course of their cases. The profiles, one row per
    county, are written first, as grouping reads them again and again."""
    path = fresh_folder(spark, folder, "county-profiles")
    curves.monthly_profiles(epidemics.county_days(warehouse(spark, folder))).write.parquet(path)
    return curves.cluster_county_curves(spark.read.parquet(path))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_keys(warehouse(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(warehouse(spark, folder))


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_column_limits(warehouse(spark, folder))
