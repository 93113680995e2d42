"""How a wide cumulative feed changed from one publication to the next.

Two publications list their counties in another order, under other names and
with other padding, and hold other dates. Their common dates are packed into
one array per county and publication, and the arrays are compared as they are;
only the dates that differ become rows. Counties with several rows in a
publication, such as the unallocated ones, are added up by date first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions import sql_text as _S
from placetally.operators.series import array_of
from placetally.plans.feeds import KEYS, PreparedFeed, measure_tag, padded_keys, prepare_feed, total_sql

SIDES = ("earlier", "later")


def _totals(prepared: PreparedFeed, dates: list, side: str) -> DataFrame:
    """Padded codes, the publication and the running totals on ``dates``."""
    column = dict(zip(prepared.dates, prepared.kept_columns, strict=True))
    totals = array_of([total_sql(prepared.frame, column[date]) for date in dates]).cast("array<bigint>")
    return prepared.frame.select(*padded_keys(), F.lit(side).alias("side"), totals.alias("totals"))


def feed_revisions(spark: SparkSession, earlier: DataFrame, later: DataFrame, label: str) -> DataFrame:
    """Running totals that differ between two publications of a feed: ``type,
    statefips, countyfips, reportdate, earlier_total, later_total, change``.

    Only dates with a value in both are compared. A total is null if a cell of
    the county is missing on that date or the publication lacks the county;
    null differs from every number, not from null.
    """
    prepared = [prepare_feed(spark, feed) for feed in (earlier, later)]
    dates = sorted(set(prepared[0].dates) & set(prepared[1].dates))
    if not dates:
        return spark.createDataFrame([], "type string, statefips string, countyfips string, reportdate date, earlier_total bigint, later_total bigint, change bigint")
    rows = _totals(prepared[0], dates, SIDES[0]).unionByName(_totals(prepared[1], dates, SIDES[1]))
    whole = {side: F.max(F.when(F.col("side") == side, F.col("totals"))).alias(side) for side in SIDES}
    count = [F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in SIDES]
    counties = rows.groupBy(*KEYS).agg(*whole.values(), *count)
    repeated = F.greatest(*(f"{side}_rows" for side in SIDES)) > 1
    # A county without a row in a publication has no totals there: an array of nulls.
    none = F.array_repeat(F.lit(None).cast("bigint"), len(dates))
    day = F.array(*(F.lit(d) for d in dates))
    compared = counties.filter(~repeated).select(*KEYS, F.inline(F.filter(
        F.arrays_zip(day.alias("reportdate"), F.coalesce("earlier", none).alias("earlier_total"), F.coalesce("later", none).alias("later_total")),
        lambda cell: ~cell["earlier_total"].eqNullSafe(cell["later_total"]),
    )))

    def added_up(side: str):
        own = F.col("side") == side
        full = F.count_if(own & F.col("total").isNotNull()) == F.count_if(own)
        return F.when(full, F.sum(F.when(own, F.col("total")))).alias(f"{side}_total")

    cells = rows.join(counties.filter(repeated).select(*KEYS), KEYS, "left_semi").select(*KEYS, "side", F.posexplode("totals").alias("day", "total"))
    summed = cells.groupBy(*KEYS, "day").agg(*map(added_up, SIDES)).filter("NOT earlier_total <=> later_total")
    result = compared.unionByName(summed.select(*KEYS, F.get(day, "day").alias("reportdate"), "earlier_total", "later_total"))
    return result.select(F.lit(measure_tag(label)).alias("type"), *KEYS, "reportdate", "earlier_total", "later_total",
                         (F.col("later_total") - F.col("earlier_total")).alias("change"))


# DuckDB SQL stating what the revisions of both feeds are, over the input tables.
def _cells(table: str, name: str) -> str:
    state, county = _S.pad("coalesce(CAST(state_fips AS VARCHAR), '')", 2), _S.pad("coalesce(CAST(county_fips AS VARCHAR), '')", 5)
    return f"""{name}_cells AS (
  SELECT {state} AS statefips, {county} AS countyfips, {_S.feed_date("header")} AS reportdate, v
  FROM (FROM {table} UNPIVOT INCLUDE NULLS (v FOR header IN (COLUMNS('^d_'))))),
{name} AS (
  SELECT statefips, countyfips, reportdate, CASE WHEN count(v) = count(*) THEN CAST(sum(v) AS BIGINT) END AS total
  FROM {name}_cells WHERE reportdate IN (SELECT reportdate FROM {name}_cells WHERE v IS NOT NULL) GROUP BY ALL)"""


def _revisions(tag: str) -> str:
    return f"""SELECT '{tag}' AS type, statefips, countyfips, reportdate, a.total AS earlier_total, b.total AS later_total,
  b.total - a.total AS change
FROM {tag}_earlier a FULL JOIN {tag}_later b USING (statefips, countyfips, reportdate)
WHERE a.total IS DISTINCT FROM b.total AND reportdate IN (SELECT reportdate FROM {tag}_earlier)
  AND reportdate IN (SELECT reportdate FROM {tag}_later)"""


FEED_REVISION_HISTORY_SQL = "WITH " + ",\n".join(
    _cells(table, name) for table, name in (
        ("cases_feed_prior", "c_earlier"), ("cases_feed", "c_later"), ("deaths_feed_prior", "d_earlier"), ("deaths_feed", "d_later"),
    )
) + f"\n{_revisions('c')}\nUNION ALL\n{_revisions('d')}"
