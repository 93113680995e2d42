"""Whole counts out of incomplete feeds.

``balanced_county_counts`` closes a feed's gaps: missing totals take the ones
before them, downward revisions are carried back to the days they correct, and
counts that no known county reported are shared out within their state.
``nowcast_recent_counts`` raises the newest days, which are still filling up,
by how incomplete the newest days of the earlier publication proved to be.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placetally.functions import sql_text as _S
from placetally.operators.series import array_of, unpivot_dates
from placetally.plans.feeds import KEYS, PreparedFeed, daily_counts_cte, daily_from_prepared, measure_tag, padded_keys, prepare_feed, total_sql
from placetally.plans.geography import COUNTY_GEOGRAPHY_CTE

#: Newest days of a publication that are taken to be incomplete.
RECENT_DAYS = 14
BALANCED = "type string, statefips string, countyfips string, reportdate date, reported bigint, allocated double"
NOWCAST = ("type string, statefips string, countyfips string, reportdate date, age_days int, reported bigint, "
           "completeness double, estimated double")


def _balance_udf():
    """Arrow function from running totals in date order to daily counts that
    are never negative; all arrays have the same length. Defined in a function
    so that it travels to the Python workers by value."""

    def balance(series):
        import numpy as np
        import pyarrow as pa

        cells, rows = series.flatten(), len(series)
        if not len(cells):
            return series
        missing = cells.is_null().to_numpy(zero_copy_only=False).reshape(rows, -1)
        totals = cells.fill_null(0).to_numpy(zero_copy_only=False).reshape(rows, -1)
        latest = np.maximum.accumulate(np.where(missing, 0, np.arange(totals.shape[1])), axis=1)
        totals = np.maximum(np.take_along_axis(totals, latest, axis=1), 0)
        totals = np.minimum.accumulate(totals[:, ::-1], axis=1)[:, ::-1]
        daily = np.diff(totals, axis=1, prepend=0)
        ends = np.arange(rows + 1, dtype=np.int32) * totals.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(daily.ravel()))

    return F.arrow_udf(balance, "array<bigint>")


def balanced_county_counts(spark: SparkSession, feed: DataFrame, label: str, counties: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """Daily counts per county of ``counties``: what it reported, and its share
    of the state's counts without a known county, in proportion to all it
    reported (equal shares where no county reported any).

    Every feed row holds every date, so a county's whole count can travel with
    its days: one shuffle adds up repeated rows, another shares out per state.
    """
    prepared = prepare_feed(spark, feed, kept=kept)
    if not prepared.kept_columns:
        return spark.createDataFrame([], BALANCED)
    ordered = sorted(zip(prepared.dates, prepared.kept_columns, strict=True), key=lambda column: column[0])
    totals = array_of([total_sql(prepared.frame, name) for _, name in ordered]).cast("array<bigint>")
    rows = prepared.frame.select(*padded_keys(), _balance_udf()(totals).alias("daily"))
    known = counties.select(*KEYS, F.lit(True).alias("known")).distinct()
    located = rows.join(known, KEYS, "left").select(
        "statefips", F.when(F.col("known"), F.col("countyfips")).alias("countyfips"),
        F.aggregate("daily", F.lit(0).cast("bigint"), lambda done, count: done + count).alias("whole"),
        F.inline(unpivot_dates(F.col("daily"), [date for date, _ in ordered])),
    )
    days = located.groupBy("statefips", "countyfips", "reportdate").agg(F.sum("quantity").alias("reported"), F.sum("whole").alias("whole"))
    state = Window.partitionBy("statefips", "reportdate")
    is_known = F.col("countyfips").isNotNull()
    shared = days.select(
        "*", F.sum(F.when(~is_known, F.col("reported"))).over(state).alias("unplaced"),
        F.sum(F.when(is_known, F.col("whole"))).over(state).alias("state_whole"), F.count("countyfips").over(state).alias("counties"),
    )
    share = F.when(F.col("state_whole") > 0, F.col("unplaced") * F.col("whole").cast("double") / F.col("state_whole")).otherwise(
        F.col("unplaced") / F.col("counties")
    )
    return shared.filter(is_known).select(
        F.lit(measure_tag(label)).alias("type"), *KEYS, "reportdate", "reported", F.coalesce(share, F.lit(0.0)).alias("allocated")
    )


def _recent_counts(prepared: PreparedFeed, label: str, counties: DataFrame, dates: set) -> DataFrame:
    daily = daily_from_prepared(prepared, label, counties, dates)
    return daily.groupBy(*KEYS, "reportdate").agg(F.sum("quantity").alias("reported"))


def nowcast_recent_counts(
    spark: SparkSession, earlier: DataFrame, later: DataFrame, label: str, counties: DataFrame,
    kept: tuple[list[str] | None, list[str] | None] = (None, None),
) -> DataFrame:
    """The newest ``RECENT_DAYS`` days of feed ``later`` per county, reported
    and estimated. Completeness at an age is what the ``earlier`` publication
    held of a day of that age, against what the later one holds of it, over the
    counties of both; null unless both are positive."""
    old, new = (prepare_feed(spark, feed, kept=names) for feed, names in zip((earlier, later), kept, strict=True))
    if not new.dates:
        return spark.createDataFrame([], NOWCAST)
    last = max(new.dates)
    then = max(old.dates, default=last)

    def newest(day) -> set:
        return {day - timedelta(days=age) for age in range(RECENT_DAYS)}

    def age(day) -> Column:
        return F.datediff(F.lit(day), "reportdate").alias("age_days")

    before = _recent_counts(old, label, counties, newest(then)) if old.dates else None
    now = _recent_counts(new, label, counties, newest(then) | newest(last))
    current = now.select(*KEYS, "reportdate", age(last), "reported").filter(F.col("age_days").between(0, RECENT_DAYS - 1))
    if before is None:
        known = current.withColumn("completeness", F.lit(None).cast("double"))
    else:
        sums = [
            one.join(other.select(*KEYS).distinct(), KEYS, "left_semi").groupBy(age(then)).agg(F.sum("reported").alias(name))
            for one, other, name in ((before, now, "held"), (now, before, "final"))
        ]
        completeness = F.when((F.col("held") > 0) & (F.col("final") > 0), F.col("held") / F.col("final"))
        known = current.join(sums[0].join(sums[1], "age_days").select("age_days", completeness.alias("completeness")), "age_days", "left")
    return known.select(
        F.lit(measure_tag(label)).alias("type"), *KEYS, "reportdate", "age_days", "reported", "completeness",
        (F.col("reported") / F.col("completeness")).alias("estimated"),
    )


# DuckDB SQL stating what these jobs return for both feeds, over the input tables.
_KNOWN = "EXISTS (SELECT 1 FROM county_geography g WHERE g.statefips = {0}.statefips AND g.countyfips = {0}.countyfips)"


def _balanced(table: str, tag: str) -> str:
    state, county = _S.pad("coalesce(CAST(state_fips AS VARCHAR), '')", 2), _S.pad("coalesce(CAST(county_fips AS VARCHAR), '')", 5)
    return f"""{tag}_cells AS MATERIALIZED (
  SELECT rid, {state} AS statefips, {county} AS countyfips, {_S.feed_date("header")} AS reportdate, v
  FROM (FROM (SELECT row_number() OVER () AS rid, * FROM {table}) UNPIVOT INCLUDE NULLS (v FOR header IN (COLUMNS('^d_'))))),
{tag}_filled AS (
  SELECT * EXCLUDE (v), greatest(coalesce(last_value(v IGNORE NULLS) OVER (PARTITION BY rid ORDER BY reportdate), 0), 0) AS v
  FROM {tag}_cells WHERE reportdate IN (SELECT reportdate FROM {tag}_cells WHERE v IS NOT NULL)),
{tag}_level AS (
  SELECT * EXCLUDE (v), min(v) OVER (PARTITION BY rid ORDER BY reportdate ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v
  FROM {tag}_filled),
{tag}_daily AS (
  SELECT *, v - coalesce(lag(v) OVER (PARTITION BY rid ORDER BY reportdate), 0) AS quantity FROM {tag}_level),
{tag}_placed AS (
  SELECT statefips, countyfips, reportdate, sum(quantity) AS reported FROM {tag}_daily x WHERE {_KNOWN.format("x")} GROUP BY ALL),
{tag}_unplaced AS (
  SELECT statefips, reportdate, sum(quantity) AS unplaced FROM {tag}_daily x WHERE NOT {_KNOWN.format("x")} GROUP BY ALL),
{tag}_whole AS (SELECT statefips, countyfips, sum(reported) AS whole FROM {tag}_placed GROUP BY ALL),
{tag}_share AS (
  SELECT *, sum(whole) OVER (PARTITION BY statefips) AS state_whole, count(*) OVER (PARTITION BY statefips) AS counties FROM {tag}_whole)"""


def _balanced_rows(tag: str) -> str:
    return f"""SELECT '{tag}' AS type, statefips, countyfips, reportdate, CAST(reported AS BIGINT) AS reported,
  coalesce(CASE WHEN state_whole > 0 THEN CAST(unplaced * whole AS DOUBLE) / state_whole ELSE unplaced / counties END, 0) AS allocated
FROM {tag}_placed JOIN {tag}_share USING (statefips, countyfips) LEFT JOIN {tag}_unplaced USING (statefips, reportdate)"""


BALANCED_COUNTY_COUNTS_SQL = (
    f"WITH {COUNTY_GEOGRAPHY_CTE},\n{_balanced('cases_feed', 'c')},\n{_balanced('deaths_feed', 'd')}\n"
    f"{_balanced_rows('c')}\nUNION ALL\n{_balanced_rows('d')}"
)


def _nowcast(tag: str) -> str:
    def sums(one: str, other: str) -> str:
        return f"""(SELECT sum(quantity) FROM {one}_known x WHERE reportdate = (SELECT max(reportdate) FROM {tag}0_known) - age_days
    AND EXISTS (SELECT 1 FROM {other}_known y WHERE y.statefips = x.statefips AND y.countyfips = x.countyfips))"""

    return f"""SELECT '{tag}' AS type, statefips, countyfips, reportdate, age_days, reported, completeness, reported / completeness AS estimated
FROM (SELECT statefips, countyfips, reportdate, CAST((SELECT max(reportdate) FROM {tag}_known) - reportdate AS INTEGER) AS age_days,
             CAST(sum(quantity) AS BIGINT) AS reported FROM {tag}_known GROUP BY ALL)
JOIN (SELECT age_days, CASE WHEN held > 0 AND final > 0 THEN held / final END AS completeness
      FROM (SELECT age_days, {sums(f"{tag}0", tag)} AS held, {sums(tag, f"{tag}0")} AS final
            FROM (SELECT CAST(range AS INTEGER) AS age_days FROM range(0, 14)))) USING (age_days)"""


NOWCAST_RECENT_COUNTS_SQL = "WITH " + ",\n".join([COUNTY_GEOGRAPHY_CTE, *(
    f"{daily_counts_cte(table, name)},\n{name}_known AS MATERIALIZED (SELECT * FROM {name}_daily x WHERE {_KNOWN.format('x')})"
    for table, name in (("cases_feed_prior", "c0"), ("cases_feed", "c"), ("deaths_feed_prior", "d0"), ("deaths_feed", "d"))
)]) + f"\n{_nowcast('c')}\nUNION ALL\n{_nowcast('d')}"
