"""Daily cases per county, forecast four weeks ahead.

A county's level is its mean over the newest two weeks. How fast cases grow and
how they spread over the days of a week is learned from all counties together,
which steadies small ones; growth is damped week by week, since no trend lasts.
The same method, given only what was known four weeks ago, forecasts the last
four weeks, to be held against what happened.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.plans.facts import KEYS

HORIZON_DAYS = 28
LEVEL_DAYS = 14
#: Days from which the pattern of a week is learned.
WEEKDAY_DAYS = 56
#: How much of the weekly growth is left one week later, and its bounds.
DAMPING, LEAST_GROWTH, MOST_GROWTH = 0.9, 1 / 3, 3.0
FORECAST = "statefips string, countyfips string, reportdate date, forecast double, actual bigint"


def _growth_exponents() -> list[float]:
    """Weeks of undamped growth from the middle of the level's two weeks to
    each week of the forecast."""
    reach, exponents = 0.5, []
    for week in range(1, HORIZON_DAYS // 7 + 1):
        reach += DAMPING**week
        exponents.append(reach)
    return exponents


def forecast_county_cases(days: DataFrame) -> DataFrame:
    """Forecasts for the last ``HORIZON_DAYS`` days and as many after them, for
    each county with a fact before: ``statefips, countyfips, reportdate,
    forecast, actual`` (null where there is no fact).

    ``days`` has one row per county and day. Days without a fact and negative
    cases count as none; a forecast sees nothing after the day it starts from.
    """
    last: date | None = days.agg(F.max("reportdate")).first()[0]
    if last is None:
        return days.sparkSession.createDataFrame([], FORECAST)
    start = last - timedelta(days=HORIZON_DAYS)
    origins = F.explode(F.array(F.lit(start), F.lit(last))).alias("origin")
    age = F.datediff("origin", "reportdate")
    recent = days.filter(F.col("reportdate") > start - timedelta(days=WEEKDAY_DAYS)).select(
        *KEYS, "reportdate", F.greatest("cases", F.lit(0)).alias("cases"), origins
    ).withColumn("age", age).filter(F.col("age").between(0, WEEKDAY_DAYS - 1))

    def cases(which) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("cases"))), F.lit(0))

    newest = F.col("age") < LEVEL_DAYS
    levels = recent.groupBy(*KEYS, "origin").agg((cases(newest) / LEVEL_DAYS).alias("level"))
    pooled = recent.groupBy("origin").agg(
        cases(newest).alias("now"), cases(F.col("age").between(LEVEL_DAYS, 2 * LEVEL_DAYS - 1)).alias("before"),
        F.sum("cases").alias("all"), F.array(*(cases(F.col("age") % 7 == k) for k in range(7))).alias("by_weekday"),
    )
    # Growth from two weeks to the next two is that of two weeks.
    weekly = F.when(F.col("before") > 0, F.sqrt(F.col("now") / F.col("before"))).otherwise(1.0)
    patterns = pooled.select("origin", F.least(F.greatest(weekly, F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH)).alias("growth"), "all", "by_weekday")

    counties = days.filter(F.col("reportdate") <= start).select(*KEYS).distinct()
    ahead = counties.select(*KEYS, origins).select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))).alias("ahead"))
    exponent = F.get(F.array(*map(F.lit, _growth_exponents())), F.floor((F.col("ahead") - 1) / 7).cast("int"))
    weekday = F.get("by_weekday", F.pmod(-F.col("ahead"), F.lit(7))) * 7 / F.col("all")
    value = F.col("level") * F.pow("growth", exponent) * weekday
    forecasts = ahead.join(levels, [*KEYS, "origin"], "left").join(patterns, "origin", "left").select(
        *KEYS, F.date_add("origin", F.col("ahead")).alias("reportdate"),
        F.coalesce(F.when(F.col("all") > 0, value), F.lit(0.0)).alias("forecast"),
    )
    actual = days.filter(F.col("reportdate") > start).select(*KEYS, "reportdate", F.col("cases").alias("actual"))
    return forecasts.join(actual, [*KEYS, "reportdate"], "left").select(*KEYS, "reportdate", "forecast", "actual")
