"""Forecasts against what happened, and groups of counties by their curves."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placetally.jobs import context, facts
from placetally.plans.curves import cluster_county_curves, monthly_profiles
from placetally.plans.epidemics import county_days
from placetally.plans.forecasts import HORIZON_DAYS, forecast_county_cases

DAYS = "statefips string, countyfips string, reportdate date, cases bigint, deaths bigint"


@pytest.fixture(scope="module")
def large_days(spark, data_root):
    return county_days(context.warehouse(spark, f"{data_root}/sf0.1"))


def test_forecast_beats_the_same_weekday(spark, large_days):
    known = {(r.countyfips, r.reportdate): r.cases for r in large_days.filter("reportdate >= '2023-11-01'").collect()}
    start = max(day for _, day in known) - dt.timedelta(days=HORIZON_DAYS)
    rows = forecast_county_cases(large_days).collect()
    assert len(rows) == 2 * HORIZON_DAYS * large_days.select("countyfips").distinct().count()
    assert all(row.forecast >= 0 and row.actual == known.get((row.countyfips, row.reportdate)) for row in rows)
    error = naive = 0.0
    for row in rows:
        if row.actual is not None:
            same = start - dt.timedelta(days=(start - row.reportdate).days % 7)
            error += abs(row.forecast - row.actual)
            naive += abs(known.get((row.countyfips, same), 0) - row.actual)
    assert error <= 0.7 * naive


def test_forecast_of_past_days_ignores_later_facts(spark, medium):
    days = county_days(context.warehouse(spark, medium))
    last = days.agg(F.max("reportdate")).first()[0]
    start = last - dt.timedelta(days=HORIZON_DAYS)
    changed = days.withColumn("cases", F.when(F.col("reportdate") > start, F.col("cases") * 50 + 7).otherwise(F.col("cases")))
    past = [
        {(r.countyfips, r.reportdate): r.forecast for r in forecast_county_cases(some).filter(F.col("reportdate") <= last).collect()}
        for some in (days, changed)
    ]
    assert past[0] == past[1]


def test_forecast_of_odd_counties(spark):
    """Made-up facts: a steady county, one that stopped, one that began late."""
    day = lambda back: dt.date(2024, 3, 1) - dt.timedelta(days=back)
    rows = [("01", "01001", day(back), 10, 0) for back in range(90)]
    rows += [("01", "01003", day(80), 5, 0), ("01", "01005", day(3), 1, 0), ("01", "01007", day(40), -4, 0)]
    got = defaultdict(list)
    for row in forecast_county_cases(spark.createDataFrame(rows, DAYS)).collect():
        got[row.countyfips].append(row.forecast)
    assert set(got) == {"01001", "01003", "01007"}
    assert all(value == pytest.approx(10, rel=0.2) for value in got["01001"])
    assert set(got["01003"]) == set(got["01007"]) == {0.0}
    assert forecast_county_cases(spark.createDataFrame([], DAYS)).count() == 0


def test_groups_have_the_nearest_centre(spark, data_root, large_days):
    profiles = {r.countyfips: r.profile for r in monthly_profiles(large_days).collect()}
    rows = facts.cluster_county_curves(spark, f"{data_root}/sf0.1").collect()
    assert {row.countyfips for row in rows} == set(profiles) and len(rows) == len(profiles)
    members = defaultdict(list)
    for row in rows:
        members[row.cluster].append(profiles[row.countyfips])
    centres = {k: [sum(month) / len(group) for month in zip(*group, strict=True)] for k, group in members.items()}
    assert set(centres) == set(range(1, 9))
    nearest = 0
    for row in rows:
        distance = {k: math.dist(profiles[row.countyfips], centre) for k, centre in centres.items()}
        assert row.distance == pytest.approx(distance[row.cluster], abs=1e-9)
        nearest += distance[row.cluster] <= min(distance.values()) + 1e-9
    assert nearest >= 0.99 * len(rows)


def test_few_distinct_curves(spark):
    """Made-up facts: two counties alike but for their size, one other, and
    one whose cases add up to nothing."""
    one, two = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    rows = [(f"0{k}", f"0{k}001", day, cases, 0) for k, pair in enumerate([(1, 3), (7, 21), (5, -1), (2, -2)]) for day, cases in zip((one, two), pair, strict=True)]
    got = {r.statefips: (r.cluster, r.distance) for r in cluster_county_curves(monthly_profiles(spark.createDataFrame(rows, DAYS))).collect()}
    assert set(got) == {"00", "01", "02"}
    assert got["00"] == got["01"] != got["02"] and {distance for _, distance in got.values()} == {0.0}
    assert cluster_county_curves(monthly_profiles(spark.createDataFrame([], DAYS))).count() == 0
