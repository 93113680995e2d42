"""Every job with a SQL statement of its result, checked on two input folders:
a regular one and the one with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from placetally.jobs import facts, feeds, geography, staged, warehouse
from placetally.plans import checks as checks_sql
from placetally.plans import epidemics as epidemics_sql
from placetally.plans import estimates as estimates_sql
from placetally.plans import facts as facts_sql
from placetally.plans import feeds as feeds_sql
from placetally.plans import geography as geo_sql
from placetally.plans import revisions as revisions_sql
from placetally.plans import staged as staged_sql
from placetally.plans import warehouse as warehouse_sql
from tests.sqlcheck import assert_same, duck

# job name -> (job, SQL of its result, columns not compared)
CASES = {
    "build_state_geography": (geography.build_state_geography, geo_sql.STATE_GEOGRAPHY_SQL, ()),
    "state_lookup": (geography.state_lookup, geo_sql.STATE_LOOKUP_SQL, ()),
    "build_county_geography": (geography.build_county_geography, geo_sql.COUNTY_GEOGRAPHY_SQL, ()),
    "county_lookup": (geography.county_lookup, geo_sql.COUNTY_LOOKUP_SQL, ()),
    "build_population": (geography.build_population, geo_sql.POPULATION_SQL, ()),
    "unknown_population_counties": (geography.unknown_population_counties, geo_sql.UNKNOWN_POPULATION_COUNTIES_SQL, ()),
    "orphan_hierarchy_rows": (geography.orphan_hierarchy_rows, geo_sql.ORPHAN_HIERARCHY_ROWS_SQL, ()),
    "dimension_key_conflicts": (geography.dimension_key_conflicts, geo_sql.DIMENSION_KEY_CONFLICTS_SQL, ()),
    "build_daily_counts": (feeds.build_daily_counts, feeds_sql.DAILY_COUNTS_SQL, ()),
    "ingest_feeds": (feeds.ingest_feeds, feeds_sql.INGEST_FEEDS_SQL, ()),
    "negative_daily_corrections": (feeds.negative_daily_corrections, feeds_sql.NEGATIVE_DAILY_CORRECTIONS_SQL, ()),
    "feed_state_daily_totals": (feeds.feed_state_daily_totals, feeds_sql.FEED_STATE_DAILY_TOTALS_SQL, ()),
    "unknown_feed_counties": (feeds.unknown_feed_counties, feeds_sql.UNKNOWN_FEED_COUNTIES_SQL, ()),
    "one_feed_county_days": (feeds.one_feed_county_days, feeds_sql.ONE_FEED_COUNTY_DAYS_SQL, ()),
    "feed_daily_facts": (feeds.feed_daily_facts, feeds_sql.FEED_DAILY_FACTS_SQL, ()),
    "scan_staged_daily": (staged.scan_staged_daily, staged_sql.SCAN_STAGED_DAILY_SQL, ()),
    "quarantine_staged_rejects": (staged.quarantine_staged_rejects, staged_sql.QUARANTINE_STAGED_REJECTS_SQL, ()),
    "reject_counts": (staged.reject_counts, staged_sql.REJECT_COUNTS_SQL, ()),
    "late_staged_records": (staged.late_staged_records, staged.LATE_STAGED_RECORDS_SQL, ()),
    "staged_key_conflicts": (staged.staged_key_conflicts, staged.STAGED_KEY_CONFLICTS_SQL, ()),
    "load_regions": (warehouse.load_regions, warehouse_sql.LOAD_REGIONS_SQL, ()),
    "load_divisions": (warehouse.load_divisions, warehouse_sql.LOAD_DIVISIONS_SQL, ()),
    "load_states": (warehouse.load_states, warehouse_sql.LOAD_STATES_SQL, ()),
    "load_counties": (warehouse.load_counties, warehouse_sql.LOAD_COUNTIES_SQL, ()),
    "load_bridge": (warehouse.load_bridge, warehouse_sql.LOAD_BRIDGE_SQL, ()),
    "load_cases_deaths": (warehouse.load_cases_deaths, warehouse_sql.LOAD_CASES_DEATHS_SQL, ("loaddate",)),
    "load_population": (warehouse.load_population, warehouse_sql.LOAD_POPULATION_SQL, ()),
    "update_average_deaths": (warehouse.update_average_deaths, warehouse_sql.UPDATE_AVERAGE_DEATHS_SQL, ()),
    "county_geography_dimension": (facts.county_geography_dimension, facts_sql.COUNTY_GEOGRAPHY_DIMENSION_SQL, ()),
    "county_daily_facts": (facts.county_daily_facts, facts_sql.COUNTY_DAILY_FACTS_SQL, ()),
    "county_daily_facts_full": (facts.county_daily_facts_full, facts_sql.COUNTY_DAILY_FACTS_FULL_SQL, ()),
    "national_daily_totals": (facts.national_daily_totals, facts_sql.NATIONAL_DAILY_TOTALS_SQL, ()),
    "state_daily_totals": (facts.state_daily_totals, facts_sql.STATE_DAILY_TOTALS_SQL, ()),
    "region_daily_totals": (facts.region_daily_totals, facts_sql.REGION_DAILY_TOTALS_SQL, ()),
    "county_cumulative_totals": (facts.county_cumulative_totals, facts_sql.COUNTY_CUMULATIVE_TOTALS_SQL, ()),
    "county_seven_day_average": (facts.county_seven_day_average, facts_sql.COUNTY_SEVEN_DAY_AVERAGE_SQL, ()),
    "county_monthly_totals": (facts.county_monthly_totals, facts_sql.COUNTY_MONTHLY_TOTALS_SQL, ()),
    "county_per_capita_totals": (facts.county_per_capita_totals, facts_sql.COUNTY_PER_CAPITA_TOTALS_SQL, ()),
    "top_counties_by_death_rate": (facts.top_counties_by_death_rate, facts_sql.TOP_COUNTIES_BY_DEATH_RATE_SQL, ()),
    "reported_vs_all_cause_deaths": (facts.reported_vs_all_cause_deaths, facts_sql.REPORTED_VS_ALL_CAUSE_DEATHS_SQL, ()),
    "counties_without_facts": (facts.counties_without_facts, facts_sql.COUNTIES_WITHOUT_FACTS_SQL, ()),
    "census_without_mortality": (facts.census_without_mortality, facts_sql.CENSUS_WITHOUT_MORTALITY_SQL, ()),
    "county_weekly_totals": (facts.county_weekly_totals, facts_sql.COUNTY_WEEKLY_TOTALS_SQL, ()),
    "county_case_fatality": (facts.county_case_fatality, facts_sql.COUNTY_CASE_FATALITY_SQL, ()),
    "county_trailing_case_fatality": (facts.county_trailing_case_fatality, epidemics_sql.COUNTY_TRAILING_CASE_FATALITY_SQL, ()),
    "high_transmission_periods": (facts.high_transmission_periods, epidemics_sql.HIGH_TRANSMISSION_PERIODS_SQL, ()),
    "state_case_death_lag": (facts.state_case_death_lag, epidemics_sql.STATE_CASE_DEATH_LAG_SQL, ()),
    "county_reproduction_number": (facts.county_reproduction_number, epidemics_sql.COUNTY_REPRODUCTION_NUMBER_SQL, ()),
    "feed_revision_history": (feeds.feed_revision_history, revisions_sql.FEED_REVISION_HISTORY_SQL, ()),
    "balanced_county_counts": (feeds.balanced_county_counts, estimates_sql.BALANCED_COUNTY_COUNTS_SQL, ()),
    "nowcast_recent_counts": (feeds.nowcast_recent_counts, estimates_sql.NOWCAST_RECENT_COUNTS_SQL, ()),
    "empty_feed_dates": (feeds.empty_feed_dates, feeds_sql.EMPTY_FEED_DATES_SQL, ()),
    "feed_date_headers": (feeds.feed_date_headers, feeds_sql.FEED_DATE_HEADERS_SQL, ()),
    "incomplete_feed_rows": (feeds.incomplete_feed_rows, feeds_sql.INCOMPLETE_FEED_ROWS_SQL, ()),
    "repeated_feed_keys": (feeds.repeated_feed_keys, feeds_sql.REPEATED_FEED_KEYS_SQL, ()),
    "staged_feed_differences": (staged.staged_feed_differences, staged.STAGED_FEED_DIFFERENCES_SQL, ()),
    "check_primary_keys": (facts.check_primary_keys, checks_sql.CHECK_PRIMARY_KEYS_SQL, ()),
    "check_foreign_keys": (facts.check_foreign_keys, checks_sql.CHECK_FOREIGN_KEYS_SQL, ()),
    "check_column_limits": (facts.check_column_limits, checks_sql.CHECK_COLUMN_LIMITS_SQL, ()),
}


@pytest.fixture(scope="module")
def medium_duck(medium):
    return duck(medium)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, medium, medium_duck, name):
    job, sql, ignore = CASES[name]
    assert_same(job(spark, medium), medium_duck, sql, ignore)


def test_end_to_end_refresh_matches_sql(spark, medium, medium_duck):
    from placetally.jobs.refresh import end_to_end_refresh

    assert_same(end_to_end_refresh(spark, medium), medium_duck, facts_sql.COUNTY_DAILY_FACTS_FROM_FEEDS_SQL)



# On the odd tables two state rows have no name, so the jobs that look up
# postal codes fail; every other job must still match its statement.
FAILS_ON_ODD = {"build_state_geography", "state_lookup", "dimension_key_conflicts", "feed_daily_facts"}


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(set(CASES) - FAILS_ON_ODD))
def test_job_matches_sql_on_odd_rows(spark, odd, odd_duck, name):
    job, sql, ignore = CASES[name]
    assert_same(job(spark, odd), odd_duck, sql, ignore)


@pytest.mark.parametrize("name", sorted(FAILS_ON_ODD))
def test_missing_postal_code_fails_job(spark, odd, name):
    job = CASES[name][0]
    with pytest.raises(Exception, match="statecode"):
        job(spark, odd).collect()


def test_top_counties_two_phase_equals_one_window(spark):
    from placetally.plans.facts import top_counties_by_death_rate

    # Made-up rates: one state with many counties, ties and nulls.
    rows = [("01", f"01{i:03d}", f"C{i}", float(i % 37) if i % 11 else None) for i in range(400)]
    rows += [("02", "02001", "Only", 5.0)]
    df = spark.createDataFrame(rows, "statefips string, countyfips string, countyname string, deaths_per_100k double")
    got = sorted(tuple(r) for r in top_counties_by_death_rate(df).collect())
    ranked = sorted(rows, key=lambda r: (r[0], r[3] is None, -(r[3] or 0), r[1]))
    want, seen = [], {}
    for st, cf, name, rate in ranked:
        seen[st] = seen.get(st, 0) + 1
        if seen[st] <= 10:
            want.append((st, seen[st], cf, name, rate))
    assert got == sorted(want)
