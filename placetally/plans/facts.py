"""The daily facts view over the warehouse, and the reports built on it.

The view joins the geography (regions, bridge, divisions, states, counties;
one row per county, small and broadcast after a size check) to the cases
table, then the cases to the deaths on county and day, all inner joins. The
cases-deaths join is the one large join; it is keyed on the full fact key, so
no county, however large, lands in one task. Per-county windows (running
totals, seven-day averages) hold at most one row per day and county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.operators.joins import align_facts, geography_dimension, join_dimension_to_fact
from placetally.plans.warehouse import FEED_WAREHOUSE_CTE, WAREHOUSE_CTE, Warehouse

KEYS = ["statefips", "countyfips"]
FACT_COLUMNS = [
    "regionname", "divisionname", "statefips", "statecode", "countyfips", "countyname",
    "reportdate", "cases", "deaths",
]
VIEW_NAME = "county_daily_facts"


def county_geography_dimension(w: Warehouse) -> DataFrame:
    """One row per county with its region, division and state."""
    return geography_dimension(
        w.table("regions"), w.table("bridge"), w.table("divisions"), w.table("states"), w.table("counties")
    )


def county_daily_facts(w: Warehouse, view_name: str | None = VIEW_NAME) -> DataFrame:
    """Daily cases and deaths per county with region, division and state,
    registered as a temporary view when ``view_name`` is given."""
    geo = county_geography_dimension(w)
    counties = (w.tables.version("counties") or {}).get("rows")
    facts = join_dimension_to_fact(geo, align_facts(w.table("cases"), w.table("deaths")), counties)
    facts = facts.select(*FACT_COLUMNS)
    if view_name:
        facts.createOrReplaceTempView(view_name)
    return facts


def county_daily_facts_full(w: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """The facts with each county's 2019 population and average yearly
    all-cause deaths (null without a census row)."""
    facts = facts if facts is not None else county_daily_facts(w, None)
    census = w.table("census").select(*KEYS, "pop2019", "annual_avg_all_deaths")
    return facts.join(census, KEYS, "left").select(
        *FACT_COLUMNS, "pop2019", "annual_avg_all_deaths"
    )


def _sums(*extra):
    return [F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), *extra]


def national_daily_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("reportdate").agg(*_sums(F.count(F.lit(1)).alias("counties")))


def state_daily_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("statefips", "statecode", "reportdate").agg(
        *_sums(F.count(F.lit(1)).alias("counties"))
    )


def region_daily_totals(facts: DataFrame) -> DataFrame:
    """Per division and per whole region (``divisionname`` null) and day, in
    one grouping-sets aggregation over the facts."""
    totals = facts.groupingSets(
        [["regionname", "divisionname", "reportdate"], ["regionname", "reportdate"]],
        "regionname", "divisionname", "reportdate",
    ).agg(*_sums(F.count(F.lit(1)).alias("counties")))
    return totals.select("regionname", "divisionname", "reportdate", "cases", "deaths", "counties")


def county_cumulative_totals(facts: DataFrame) -> DataFrame:
    """Running totals per county through each reported day."""
    to_date = Window.partitionBy(*KEYS).orderBy("reportdate").rangeBetween(Window.unboundedPreceding, 0)
    return facts.select(
        *KEYS, "reportdate", "cases", "deaths",
        F.sum("cases").over(to_date).alias("cum_cases"),
        F.sum("deaths").over(to_date).alias("cum_deaths"),
    )


def county_seven_day_average(facts: DataFrame) -> DataFrame:
    """Trailing seven-day averages per county: days d-6..d summed and divided
    by 7 (missing days count as zero)."""
    day = F.unix_date("reportdate")
    week = Window.partitionBy(*KEYS).orderBy(day).rangeBetween(-6, 0)
    return facts.select(
        *KEYS, "reportdate",
        (F.sum("cases").over(week) / F.lit(7.0)).alias("avg_cases"),
        (F.sum("deaths").over(week) / F.lit(7.0)).alias("avg_deaths"),
    )


def county_monthly_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*KEYS, F.trunc("reportdate", "month").alias("month_start")).agg(
        *_sums(F.count(F.lit(1)).alias("days"))
    )


def county_weekly_totals(facts: DataFrame) -> DataFrame:
    """Cases and deaths per county and week (weeks start on Monday), with the
    number of reported days in the week."""
    return facts.groupBy(*KEYS, F.date_trunc("week", "reportdate").cast("date").alias("week_start")).agg(
        *_sums(F.count(F.lit(1)).alias("days"))
    )


def county_case_fatality(facts: DataFrame) -> DataFrame:
    """Deaths per 100 reported cases per county over the whole period (null
    when the county's cases do not sum to a positive number)."""
    totals = facts.groupBy(*KEYS).agg(
        F.max("countyname").alias("countyname"),
        F.sum("cases").alias("total_cases"),
        F.sum("deaths").alias("total_deaths"),
    )
    return totals.select(
        *KEYS, "countyname", "total_cases", "total_deaths",
        F.when(F.col("total_cases") > 0, F.col("total_deaths") * F.lit(100.0) / F.col("total_cases")).alias(
            "deaths_per_100_cases"
        ),
    )


def county_per_capita_totals(facts: DataFrame, census: DataFrame) -> DataFrame:
    """Totals per county and per 100,000 residents of its 2019 population."""
    totals = facts.groupBy(*KEYS).agg(
        F.max("countyname").alias("countyname"),
        F.sum("cases").alias("total_cases"),
        F.sum("deaths").alias("total_deaths"),
    )
    joined = totals.join(census.select(*KEYS, "pop2019"), KEYS)
    rate = lambda c: F.when(F.col("pop2019") != 0, F.col(c) * F.lit(100000.0) / F.col("pop2019"))
    return joined.select(
        *KEYS, "countyname", "pop2019", "total_cases", "total_deaths",
        rate("total_cases").alias("cases_per_100k"), rate("total_deaths").alias("deaths_per_100k"),
    )


# Counties of one state are first ranked within this many hash buckets, so a
# state with a large share of all counties is split over several tasks.
TOP_K_BUCKETS = 16


def top_counties_by_death_rate(per_capita: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` counties of each state by deaths per 100,000 (nulls last,
    ties by county code).

    Two phases: the best ``top`` of each (state, county hash bucket), then the
    best ``top`` of those per state. Exact, because a county in a state's top
    is also in the top of its own bucket; no task ever holds more than a
    bucket of one state plus ``top`` rows per bucket.
    """
    order = [F.col("deaths_per_100k").desc_nulls_last(), F.col("countyfips")]
    bucket = F.pmod(F.xxhash64("countyfips"), F.lit(TOP_K_BUCKETS))
    local = Window.partitionBy("statefips", "_bucket").orderBy(*order)
    candidates = (
        per_capita.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .filter(F.col("_local") <= top)
    )
    overall = Window.partitionBy("statefips").orderBy(*order)
    return (
        candidates.withColumn("rank_in_state", F.row_number().over(overall))
        .filter(F.col("rank_in_state") <= top)
        .select("statefips", "rank_in_state", "countyfips", "countyname", "deaths_per_100k")
    )


def reported_vs_all_cause_deaths(facts: DataFrame, census: DataFrame) -> DataFrame:
    """Reported deaths per county and calendar year against the county's
    average yearly all-cause deaths before the period."""
    yearly = facts.groupBy(*KEYS, F.year("reportdate").alias("report_year")).agg(
        F.sum("deaths").alias("deaths")
    )
    baseline = census.filter(F.col("annual_avg_all_deaths").isNotNull()).select(
        *KEYS, F.col("annual_avg_all_deaths").alias("baseline")
    )
    return yearly.join(baseline, KEYS).select(
        *KEYS, "report_year", "deaths", "baseline",
        F.when(F.col("baseline") != 0, F.col("deaths") / F.col("baseline")).alias("ratio"),
    )


def counties_without_facts(w: Warehouse, facts: DataFrame) -> DataFrame:
    """Counties of the geography with no fact rows, and whether the cases or
    deaths table has any row for them."""
    geo = county_geography_dimension(w).select(*KEYS, "countyname").distinct()
    missing = geo.join(facts.select(*KEYS).distinct(), KEYS, "left_anti")
    flag = lambda t, name: w.table(t).select(*KEYS).distinct().withColumn(name, F.lit(True))
    return (
        missing.join(flag("cases", "in_cases"), KEYS, "left")
        .join(flag("deaths", "in_deaths"), KEYS, "left")
        .select(
            *KEYS, "countyname",
            F.coalesce("in_cases", F.lit(False)).alias("in_cases"),
            F.coalesce("in_deaths", F.lit(False)).alias("in_deaths"),
        )
    )


def census_without_mortality(census: DataFrame, mortality: DataFrame) -> DataFrame:
    """Census counties without an average all-cause death figure, with their
    number of mortality rows."""
    counts = mortality.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("mortality_rows"))
    return (
        census.filter(F.col("annual_avg_all_deaths").isNull())
        .join(counts, KEYS, "left")
        .select(*KEYS, "pop2019", F.coalesce("mortality_rows", F.lit(0)).cast("long").alias("mortality_rows"))
    )


# DuckDB SQL stating what the facts jobs return, over the input tables.
_FACTS_TAIL = """,
geo AS (
  SELECT regionid, regionname, divisionid, divisionname, statefips, statecode, countyfips, countyname
  FROM regions JOIN bridge USING (regionid) JOIN divisions USING (divisionid) JOIN states USING (statefips)
  JOIN counties USING (statefips)),
facts AS (
  SELECT g.regionname, g.divisionname, g.statefips, g.statecode, g.countyfips, g.countyname, c.reportdate,
         c.quantity AS cases, d.quantity AS deaths
  FROM geo g JOIN cases c ON c.statefips = g.statefips AND c.countyfips = g.countyfips
  JOIN deaths d ON d.statefips = c.statefips AND d.countyfips = c.countyfips AND d.reportdate = c.reportdate)
"""
FACTS_CTE = WAREHOUSE_CTE.rstrip() + _FACTS_TAIL
COUNTY_DAILY_FACTS_FROM_FEEDS_SQL = FEED_WAREHOUSE_CTE.rstrip() + _FACTS_TAIL + "SELECT * FROM facts"

COUNTY_GEOGRAPHY_DIMENSION_SQL = FACTS_CTE + "SELECT * FROM geo"
COUNTY_DAILY_FACTS_SQL = FACTS_CTE + "SELECT * FROM facts"
COUNTY_DAILY_FACTS_FULL_SQL = FACTS_CTE + """SELECT f.*, c.pop2019, c.annual_avg_all_deaths
FROM facts f LEFT JOIN census c ON c.statefips = f.statefips AND c.countyfips = f.countyfips"""
NATIONAL_DAILY_TOTALS_SQL = FACTS_CTE + """SELECT reportdate, CAST(sum(cases) AS BIGINT) AS cases,
  CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS counties FROM facts GROUP BY reportdate"""
STATE_DAILY_TOTALS_SQL = FACTS_CTE + """SELECT statefips, statecode, reportdate, CAST(sum(cases) AS BIGINT) AS cases,
  CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS counties FROM facts GROUP BY statefips, statecode, reportdate"""
REGION_DAILY_TOTALS_SQL = FACTS_CTE + """SELECT regionname, divisionname, reportdate, CAST(sum(cases) AS BIGINT) AS cases,
  CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS counties FROM facts
GROUP BY GROUPING SETS ((regionname, divisionname, reportdate), (regionname, reportdate))"""
COUNTY_CUMULATIVE_TOTALS_SQL = FACTS_CTE + """SELECT statefips, countyfips, reportdate, cases, deaths,
  CAST(sum(cases) OVER w AS BIGINT) AS cum_cases, CAST(sum(deaths) OVER w AS BIGINT) AS cum_deaths
FROM facts WINDOW w AS (PARTITION BY statefips, countyfips ORDER BY reportdate
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
COUNTY_SEVEN_DAY_AVERAGE_SQL = FACTS_CTE + """SELECT f.statefips, f.countyfips, f.reportdate,
  (SELECT sum(g.cases) FROM facts g WHERE g.statefips = f.statefips AND g.countyfips = f.countyfips
     AND g.reportdate BETWEEN f.reportdate - 6 AND f.reportdate) / 7.0 AS avg_cases,
  (SELECT sum(g.deaths) FROM facts g WHERE g.statefips = f.statefips AND g.countyfips = f.countyfips
     AND g.reportdate BETWEEN f.reportdate - 6 AND f.reportdate) / 7.0 AS avg_deaths
FROM facts f"""
COUNTY_MONTHLY_TOTALS_SQL = FACTS_CTE + """SELECT statefips, countyfips, CAST(date_trunc('month', reportdate) AS DATE) AS month_start,
  CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS days
FROM facts GROUP BY ALL"""
_PER_CAPITA = """per_capita AS (
  SELECT t.statefips, t.countyfips, t.countyname, c.pop2019, t.total_cases, t.total_deaths,
         CASE WHEN c.pop2019 <> 0 THEN t.total_cases * 100000.0 / c.pop2019 END AS cases_per_100k,
         CASE WHEN c.pop2019 <> 0 THEN t.total_deaths * 100000.0 / c.pop2019 END AS deaths_per_100k
  FROM (SELECT statefips, countyfips, max(countyname) AS countyname, CAST(sum(cases) AS BIGINT) AS total_cases,
               CAST(sum(deaths) AS BIGINT) AS total_deaths FROM facts GROUP BY statefips, countyfips) t
  JOIN census c ON c.statefips = t.statefips AND c.countyfips = t.countyfips)
"""
COUNTY_PER_CAPITA_TOTALS_SQL = FACTS_CTE.rstrip() + ",\n" + _PER_CAPITA + "SELECT * FROM per_capita"
TOP_COUNTIES_BY_DEATH_RATE_SQL = FACTS_CTE.rstrip() + ",\n" + _PER_CAPITA + """SELECT * FROM (
  SELECT statefips, CAST(row_number() OVER (PARTITION BY statefips ORDER BY deaths_per_100k DESC NULLS LAST, countyfips)
         AS INTEGER) AS rank_in_state, countyfips, countyname, deaths_per_100k FROM per_capita) WHERE rank_in_state <= 10"""
REPORTED_VS_ALL_CAUSE_DEATHS_SQL = FACTS_CTE + """SELECT y.statefips, y.countyfips, y.report_year, y.deaths,
  c.annual_avg_all_deaths AS baseline,
  CASE WHEN c.annual_avg_all_deaths <> 0 THEN y.deaths / c.annual_avg_all_deaths END AS ratio
FROM (SELECT statefips, countyfips, CAST(year(reportdate) AS INTEGER) AS report_year, CAST(sum(deaths) AS BIGINT) AS deaths
      FROM facts GROUP BY ALL) y
JOIN census c ON c.statefips = y.statefips AND c.countyfips = y.countyfips
WHERE c.annual_avg_all_deaths IS NOT NULL"""
COUNTY_WEEKLY_TOTALS_SQL = FACTS_CTE + """SELECT statefips, countyfips, CAST(date_trunc('week', reportdate) AS DATE) AS week_start,
  CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS days
FROM facts GROUP BY ALL"""
COUNTY_CASE_FATALITY_SQL = FACTS_CTE + """SELECT statefips, countyfips, countyname, total_cases, total_deaths,
  CASE WHEN total_cases > 0 THEN total_deaths * 100.0 / total_cases END AS deaths_per_100_cases
FROM (SELECT statefips, countyfips, max(countyname) AS countyname, CAST(sum(cases) AS BIGINT) AS total_cases,
             CAST(sum(deaths) AS BIGINT) AS total_deaths FROM facts GROUP BY statefips, countyfips)"""
COUNTIES_WITHOUT_FACTS_SQL = FACTS_CTE + """SELECT DISTINCT g.statefips, g.countyfips, g.countyname,
  EXISTS (SELECT 1 FROM cases c WHERE c.statefips = g.statefips AND c.countyfips = g.countyfips) AS in_cases,
  EXISTS (SELECT 1 FROM deaths d WHERE d.statefips = g.statefips AND d.countyfips = g.countyfips) AS in_deaths
FROM geo g
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.statefips = g.statefips AND f.countyfips = g.countyfips)"""
CENSUS_WITHOUT_MORTALITY_SQL = FACTS_CTE + """SELECT c.statefips, c.countyfips, c.pop2019,
  (SELECT count(*) FROM mortality m WHERE m.statefips = c.statefips AND m.countyfips = c.countyfips) AS mortality_rows
FROM census c WHERE c.annual_avg_all_deaths IS NULL"""
