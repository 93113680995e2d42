"""Questions about the course of an epidemic, over the warehouse's daily facts.

All start from ``county_days``: the facts' cases and deaths once per county and
day. Windows hold the days of one county or state, so their size is bounded by
the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.operators.joins import align_facts
from placetally.plans.facts import FACTS_CTE, KEYS, county_geography_dimension
from placetally.plans.warehouse import Warehouse

#: Longest time in days from cases to deaths that is looked at.
MOST_LAG = 42
#: New cases per 100,000 residents within seven days from which transmission is high.
HIGH = 100
#: Onward cases appear 1 to 14 days later, most of them after two or three days.
ONWARD_DAYS, ONWARD_SCALE = 14, 2.5


def day_number() -> Column:
    return F.unix_date("reportdate")


def county_days(w: Warehouse) -> DataFrame:
    """``statefips, countyfips, reportdate, cases, deaths`` of the daily facts.
    A county that the facts list under two divisions is here once."""
    known = county_geography_dimension(w).select(*KEYS).distinct()
    return align_facts(w.table("cases"), w.table("deaths")).join(known, KEYS, "left_semi")


def _last_days(days: int):
    return Window.partitionBy(*KEYS).orderBy(day_number()).rangeBetween(1 - days, 0)


def county_trailing_case_fatality(days: DataFrame) -> DataFrame:
    """Deaths per 100 cases over the 28 days up to each fact day; null when the
    cases do not add up to a positive number."""
    sums = days.select(*KEYS, "reportdate", *(F.sum(c).over(_last_days(28)).alias(f"{c}_28d") for c in ("cases", "deaths")))
    ratio = F.when(F.col("cases_28d") > 0, F.col("deaths_28d") * F.lit(100.0) / F.col("cases_28d"))
    return sums.withColumn("deaths_per_100_cases", ratio)


def high_transmission_periods(days: DataFrame, census: DataFrame) -> DataFrame:
    """Each longest run of consecutive days of high transmission per county,
    with its cases, deaths and the earliest day of its peak."""
    residents = census.filter("pop2019 > 0").select(*KEYS, "pop2019")
    weekly = days.withColumn("cases_7d", F.sum("cases").over(_last_days(7))).join(residents, KEYS)
    high = weekly.filter(F.col("cases_7d") * 100_000 >= HIGH * F.col("pop2019"))
    # Within a run of days without gaps, day and row number grow alike.
    run = day_number() - F.row_number().over(Window.partitionBy(*KEYS).orderBy(day_number()))
    peak = F.max(F.struct("cases_7d", (-day_number()).alias("day")))
    return high.withColumn("run", run).groupBy(*KEYS, "run").agg(
        F.min("reportdate").alias("first_day"), F.max("reportdate").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), peak.alias("peak"),
    ).select(*KEYS, "first_day", "last_day", "days", "cases", "deaths", F.col("peak.cases_7d").alias("peak_cases_7d"),
             F.date_from_unix_date(-F.col("peak.day")).alias("peak_day"))


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation of whole numbers, null where either is constant.
    The sums are exact, so a constant is never taken for a varying number."""
    n = F.count("*").cast("decimal(10,0)")
    total = lambda value: F.sum(value).cast("decimal(26,0)")
    one, other = F.col(x).cast("decimal(13,0)"), F.col(y).cast("decimal(13,0)")
    spread = lambda a, b: (n * total(a * b) - (F.sum(a).cast("decimal(18,0)") * F.sum(b).cast("decimal(18,0)"))).cast("double")
    varies = spread(one, one) * spread(other, other)
    return F.when(varies > 0, spread(one, other) / F.sqrt(spread(one, one)) / F.sqrt(spread(other, other)))


def state_case_death_lag(state_days: DataFrame) -> DataFrame:
    """Correlation of a state's daily cases with its deaths 0 to ``MOST_LAG``
    days later. One row per state and lag, also without any pair of days.

    ``state_days`` has one row per state and day (``statefips, reportdate,
    cases, deaths``); only these few rows are paired, never the facts.
    """
    later = Window.partitionBy("statefips").orderBy(day_number()).rangeBetween(0, MOST_LAG)
    ahead = F.collect_list(F.struct(day_number().alias("day"), F.col("deaths").alias("later_deaths"))).over(later)
    pairs = state_days.select("statefips", day_number().alias("today"), "cases", ahead.alias("ahead")).select("statefips", "today", "cases", F.inline("ahead"))
    found = pairs.groupBy("statefips", (F.col("day") - F.col("today")).alias("lag_days")).agg(
        F.count("*").alias("days"), _correlation("cases", "later_deaths").alias("correlation")
    )
    every = state_days.select("statefips").distinct().select("statefips", F.explode(F.sequence(F.lit(0), F.lit(MOST_LAG))).alias("lag_days"))
    return every.join(found, ["statefips", "lag_days"], "left").select("statefips", "lag_days", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "correlation")


def onward_weights() -> list[float]:
    """The share of onward cases that appear 1, 2, ... days later."""
    raw = [s * math.exp(-s / ONWARD_SCALE) for s in range(1, ONWARD_DAYS + 1)]
    return [w / sum(raw) for w in raw]


def county_reproduction_number(days: DataFrame) -> DataFrame:
    """New cases of a week against those that earlier cases led one to expect,
    for every fact day with enough days before it. Negative cases count as 0."""
    span = ONWARD_DAYS + 6
    weights = onward_weights()
    # What a case t days ago adds to the expectation of the last seven days.
    reach = [sum(weights[t - j - 1] for j in range(7) if 1 <= t - j <= ONWARD_DAYS) for t in range(span + 1)]
    per_county = Window.partitionBy(*KEYS)
    recent = F.collect_list(F.struct(day_number().alias("day"), F.greatest("cases", F.lit(0)).alias("cases"))).over(_last_days(span + 1))
    known = days.select(*KEYS, "reportdate", recent.alias("recent"), F.min(day_number()).over(per_county).alias("first")).filter(day_number() - F.col("first") >= span)

    def total(value) -> Column:
        return F.aggregate("recent", value(F.lit(0), F.lit(0)) * 0, lambda done, day: done + value(day_number() - day["day"], day["cases"]))

    sums = known.select(
        *KEYS, "reportdate", total(lambda ago, cases: F.when(ago < 7, cases).otherwise(F.lit(0)).cast("long")).alias("cases_7d"),
        total(lambda ago, cases: F.get(F.array(*map(F.lit, reach)), ago) * cases).alias("expected_7d"),
    )
    return sums.withColumn("reproduction_number", F.when(F.col("expected_7d") != 0, F.col("cases_7d") / F.col("expected_7d")))


# DuckDB SQL stating what these jobs return, over the input tables.
_DAYS = FACTS_CTE.rstrip() + """,
days AS (SELECT DISTINCT statefips, countyfips, reportdate, cases, deaths FROM facts)
"""
COUNTY_TRAILING_CASE_FATALITY_SQL = _DAYS + """SELECT statefips, countyfips, reportdate, cases_28d, deaths_28d,
  CASE WHEN cases_28d > 0 THEN deaths_28d * 100.0 / cases_28d END AS deaths_per_100_cases
FROM (SELECT d.statefips, d.countyfips, d.reportdate, CAST(sum(e.cases) AS BIGINT) AS cases_28d, CAST(sum(e.deaths) AS BIGINT) AS deaths_28d
      FROM days d JOIN days e ON e.statefips = d.statefips AND e.countyfips = d.countyfips AND e.reportdate BETWEEN d.reportdate - 27 AND d.reportdate
      GROUP BY ALL)"""

HIGH_TRANSMISSION_PERIODS_SQL = _DAYS.rstrip() + """,
weekly AS (
  SELECT d.*, (SELECT sum(e.cases) FROM days e WHERE e.statefips = d.statefips AND e.countyfips = d.countyfips
                 AND e.reportdate BETWEEN d.reportdate - 6 AND d.reportdate) AS cases_7d FROM days d),
high AS (
  SELECT w.* FROM weekly w JOIN census c ON c.statefips = w.statefips AND c.countyfips = w.countyfips
  WHERE c.pop2019 > 0 AND w.cases_7d * 100000 >= 100 * c.pop2019),
starts AS (
  SELECT statefips, countyfips, reportdate AS first_day FROM high h WHERE NOT EXISTS (
    SELECT 1 FROM high b WHERE b.statefips = h.statefips AND b.countyfips = h.countyfips AND b.reportdate = h.reportdate - 1)),
placed AS (
  SELECT h.*, (SELECT max(first_day) FROM starts s WHERE s.statefips = h.statefips AND s.countyfips = h.countyfips
                 AND s.first_day <= h.reportdate) AS first_day FROM high h)
SELECT statefips, countyfips, first_day, max(reportdate) AS last_day, CAST(count(*) AS INTEGER) AS days,
  CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(max(cases_7d) AS BIGINT) AS peak_cases_7d,
  arg_max(reportdate, (cases_7d, -epoch(reportdate))) AS peak_day
FROM placed GROUP BY statefips, countyfips, first_day"""

STATE_CASE_DEATH_LAG_SQL = FACTS_CTE.rstrip() + """,
daily_totals AS (SELECT statefips, reportdate, sum(cases) AS cases, sum(deaths) AS deaths FROM facts GROUP BY ALL),
lags AS (SELECT DISTINCT statefips, CAST(lag AS INTEGER) AS lag_days FROM daily_totals, range(0, 43) r(lag)),
pairs AS (SELECT l.statefips, l.lag_days, a.cases, b.deaths FROM lags l JOIN daily_totals a ON a.statefips = l.statefips
          JOIN daily_totals b ON b.statefips = l.statefips AND b.reportdate = a.reportdate + l.lag_days)
SELECT l.statefips, l.lag_days, count(p.cases) AS days,
  CASE WHEN min(p.cases) < max(p.cases) AND min(p.deaths) < max(p.deaths) THEN corr(p.cases, p.deaths) END AS correlation
FROM lags l LEFT JOIN pairs p ON p.statefips = l.statefips AND p.lag_days = l.lag_days GROUP BY l.statefips, l.lag_days"""

COUNTY_REPRODUCTION_NUMBER_SQL = _DAYS.rstrip() + """,
weights AS (SELECT s, s * exp(-s / 2.5) / sum(s * exp(-s / 2.5)) OVER () AS w FROM range(1, 15) r(s)),
sums AS (
  SELECT d.statefips, d.countyfips, d.reportdate,
    (SELECT CAST(sum(greatest(e.cases, 0)) AS BIGINT) FROM days e WHERE e.statefips = d.statefips AND e.countyfips = d.countyfips
       AND e.reportdate BETWEEN d.reportdate - 6 AND d.reportdate) AS cases_7d,
    (SELECT coalesce(sum(w.w * greatest(e.cases, 0)), 0) FROM days e JOIN weights w ON true JOIN range(0, 7) r(back) ON true
     WHERE e.statefips = d.statefips AND e.countyfips = d.countyfips AND e.reportdate + CAST(w.s + r.back AS INTEGER) = d.reportdate) AS expected_7d
  FROM days d
  WHERE d.reportdate - (SELECT min(e.reportdate) FROM days e WHERE e.statefips = d.statefips AND e.countyfips = d.countyfips) >= 20)
SELECT *, CASE WHEN expected_7d <> 0 THEN cases_7d / expected_7d END AS reproduction_number FROM sums"""
