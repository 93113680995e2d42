"""Wide cumulative feeds to daily counts, and the checks around them.

A feed has four id columns by position (county code, county name, state
postal code, state code) followed by one running-total column per date. The
daily-count job:

1. drops date columns that hold no value in any row;
2. drops rows with a null in a remaining column (county name and state
   count; the two codes do not, a missing code counts as empty text);
3. reads the dates from the headers (an unreadable header fails the job);
4. pads the codes (state to 2, county to 5 characters, never truncating);
5. differences each row in column order and unpivots to one row per date.

Only column names and the positions of non-empty columns reach the driver.
Steps 2-5 are a single projection per row, so the job has no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placetally.functions import sql_text as _S
from placetally.functions.dates import parse_date_labels, parse_header
from placetally.functions.strings import zero_pad
from placetally.operators.joins import anti_join_known_keys, semi_join_known_keys
from placetally.plans.geography import (
    COUNTY_GEOGRAPHY_CTE,
    SHEET_LEVELS_CTE,
    STATE_GEOGRAPHY_CTE,
    STATE_ROWS_CTE,
)
from placetally.operators.projection import rename_by_position, tag_measure
from placetally.operators.series import (
    array_of,
    cumulative_to_daily,
    non_empty_columns,
    quote_name,
    unpivot_dates,
)

ID_COLUMNS = ("county_fips", "county_name", "state", "state_fips")
# Id columns whose nulls drop a row; missing codes are read as empty text.
REQUIRED_IDS = ("county_name", "state")
DAILY_COLUMNS = ["statefips", "countyfips", "reportdate", "quantity", "type"]
KEYS = ["statefips", "countyfips"]


def measure_tag(label: str) -> str:
    return "c" if label == "cases" else "d"


def padded_keys() -> list:
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    return [zero_pad(text("state_fips"), 2).alias("statefips"),
            zero_pad(text("county_fips"), 5).alias("countyfips")]


def header_frame(spark: SparkSession, headers: list[str], tag: str | None = None) -> DataFrame:
    """Date headers as rows: ``type, ordinal`` (1-based), ``header`` and the
    parsed ``reportdate`` (null when unreadable)."""
    rows = [(tag, i + 1, h) for i, h in enumerate(headers)]
    frame = spark.createDataFrame(rows, "type string, ordinal int, header string")
    return frame.withColumn("reportdate", parse_date_labels("header"))


@dataclass
class PreparedFeed:
    """A feed with positional id names, its kept date columns and their dates."""

    frame: DataFrame
    date_columns: list[str]
    kept_columns: list[str]
    dates: list[_dt.date]

    def totals(self):
        """The kept date columns packed into one array, as numbers."""
        return array_of([total_sql(self.frame, c) for c in self.kept_columns])

    def with_totals(self) -> DataFrame:
        """The feed with its kept date columns packed into ``_totals``; one flat
        array keeps the plan small however many dates the feed has."""
        return self.frame.withColumn("_totals", self.totals())

    @staticmethod
    def complete():
        """True for rows with every required id and kept total present."""
        cond = F.forall("_totals", lambda x: x.isNotNull())
        for c in REQUIRED_IDS:
            cond = cond & F.col(c).isNotNull()
        return cond

    @staticmethod
    def missing_cells():
        """Number of null required ids and kept totals of a row."""
        missing = F.size(F.filter("_totals", lambda x: x.isNull())).cast("long")
        for c in REQUIRED_IDS:
            missing = missing + F.col(c).isNull().cast("long")
        return missing


def prepare_feed(
    spark: SparkSession, feed: DataFrame, check_headers: bool = True, kept: list[str] | None = None
) -> PreparedFeed:
    """Name the id columns, find the non-empty date columns (unless ``kept``
    already lists them, by their positional names) and read their dates.
    Raises ``ValueError`` on an unreadable header of a kept column."""
    frame = rename_by_position(feed, ID_COLUMNS)
    date_columns = frame.columns[len(ID_COLUMNS):]
    kept = non_empty_columns(frame, date_columns) if kept is None else list(kept)
    dates = [parse_header(h) for h in kept]
    bad = [h for h, d in zip(kept, dates) if d is None]
    if bad and check_headers:
        raise ValueError(f"unreadable date headers: {bad[:5]}{' ...' if len(bad) > 5 else ''}")
    return PreparedFeed(frame, date_columns, kept, dates)


def total_sql(frame: DataFrame, column: str) -> str:
    """SQL text of a running-total column as a number: integers as they are,
    anything else (text, doubles) as a decimal, truncated after differencing."""
    dtype = frame.schema[column].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return f"CAST({quote_name(column)} AS BIGINT)"
    return f"TRY_CAST({quote_name(column)} AS DECIMAL(38,6))"


def daily_from_prepared(
    prepared: PreparedFeed, label: str, counties: DataFrame | None = None, dates: set[_dt.date] | None = None
) -> DataFrame:
    """Daily rows of a prepared feed, if asked only those of known ``counties``
    or of some ``dates``. Both are chosen before a feed row becomes a row per date."""
    kept = prepared.with_totals().filter(prepared.complete()).select(*padded_keys(), "_totals")
    if counties is not None:
        kept = semi_join_known_keys(kept, counties, KEYS)
    daily = unpivot_dates(cumulative_to_daily(F.col("_totals")), prepared.dates)
    if dates is not None:
        daily = F.filter(daily, lambda day: day["reportdate"].isin(*dates))
    rows = kept.select(*KEYS, F.inline(daily)).withColumn("quantity", F.col("quantity").cast("long"))
    return tag_measure(rows, label).select(*DAILY_COLUMNS)


def daily_counts(
    spark: SparkSession, feed: DataFrame, label: str = "cases", kept: list[str] | None = None,
    counties: DataFrame | None = None,
) -> DataFrame:
    """One daily increment per kept feed row (of ``counties``, if given) and
    kept date: ``statefips, countyfips, reportdate, quantity, type``."""
    prepared = prepare_feed(spark, feed, kept=kept)
    if not prepared.kept_columns:
        return spark.createDataFrame([], "statefips string, countyfips string, reportdate date, quantity bigint, type string")
    return daily_from_prepared(prepared, label, counties)


def ingest_feeds(
    spark: SparkSession, cases_feed: DataFrame, deaths_feed: DataFrame,
    kept: tuple[list[str] | None, list[str] | None] = (None, None), counties: DataFrame | None = None,
) -> DataFrame:
    """Daily rows of both feeds (of ``counties``, if given), each cleaned on
    its own, as one table."""
    return daily_counts(spark, cases_feed, "cases", kept[0], counties).unionByName(
        daily_counts(spark, deaths_feed, "deaths", kept[1], counties)
    )


def feed_date_headers(spark: SparkSession, feed: DataFrame, tag: str, kept: list[str] | None = None) -> DataFrame:
    """Every date header of a feed in column order, with its date, whether the
    column is empty, and the first problem: ``unreadable``, ``repeated`` (an
    earlier column has the same date) or ``out_of_order`` (before the latest
    earlier date)."""
    frame = rename_by_position(feed, ID_COLUMNS)
    date_columns = frame.columns[len(ID_COLUMNS):]
    kept = set(non_empty_columns(frame, date_columns) if kept is None else kept)
    headers = header_frame(spark, date_columns, tag).withColumn(
        "all_null", ~F.col("header").isin(*kept) if kept else F.lit(True)
    )
    by_order = Window.partitionBy("type").orderBy("ordinal")
    earlier = by_order.rowsBetween(Window.unboundedPreceding, -1)
    same_date = Window.partitionBy("type", "reportdate").orderBy("ordinal")
    problem = (
        F.when(F.col("reportdate").isNull(), "unreadable")
        .when(F.row_number().over(same_date) > 1, "repeated")
        .when(F.col("reportdate") < F.max("reportdate").over(earlier), "out_of_order")
    )
    return headers.select(
        "type", "ordinal", "header", "reportdate", "all_null", problem.alias("problem")
    )


def empty_feed_dates(spark: SparkSession, feed: DataFrame, tag: str, kept: list[str] | None = None) -> DataFrame:
    """Date columns of a feed that hold no value at all."""
    return feed_date_headers(spark, feed, tag, kept).filter("all_null").select("type", "header", "reportdate")


def incomplete_feed_rows(spark: SparkSession, feed: DataFrame, tag: str, kept: list[str] | None = None) -> DataFrame:
    """Feed rows the daily-count job drops for a missing cell, with the
    number of missing cells (codes never count)."""
    prepared = prepare_feed(spark, feed, check_headers=False, kept=kept)
    return (
        prepared.with_totals().select(
            F.lit(tag).alias("type"), *padded_keys(), F.col("county_name").alias("countyname"),
            prepared.missing_cells().alias("missing_cells"),
        )
        .filter(F.col("missing_cells") > 0)
    )


def repeated_feed_keys(spark: SparkSession, feed: DataFrame, tag: str, kept: list[str] | None = None) -> DataFrame:
    """Padded county keys held by two or more kept feed rows, and whether those
    rows agree in every kept column."""
    prepared = prepare_feed(spark, feed, check_headers=False, kept=kept)
    rows = prepared.with_totals().filter(prepared.complete()).select(
        *padded_keys(), F.to_json(F.struct(*ID_COLUMNS, "_totals")).alias("_row")
    )
    return (
        rows.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_row").alias("_variants"))
        .filter(F.col("row_count") >= 2)
        .select(F.lit(tag).alias("type"), *KEYS, "row_count", (F.col("_variants") == 1).alias("identical"))
    )


def negative_daily_corrections(daily: DataFrame) -> DataFrame:
    """Daily rows whose increment is negative (a running total revised down)."""
    return daily.filter(F.col("quantity") < 0)


def unknown_feed_counties(daily: DataFrame, county_geography: DataFrame) -> DataFrame:
    """Daily-row keys the county geography does not list, with their number
    of daily rows and total."""
    unknown = anti_join_known_keys(daily, county_geography, KEYS)
    return unknown.groupBy("type", *KEYS).agg(
        F.count(F.lit(1)).alias("days"), F.sum("quantity").alias("total")
    )


def one_feed_county_days(daily: DataFrame, county_geography: DataFrame) -> DataFrame:
    """County-days of known counties reported by only one of the two feeds."""
    known = semi_join_known_keys(daily, county_geography, KEYS)
    per_day = known.groupBy(*KEYS, "reportdate").agg(
        F.max((F.col("type") == "c").cast("int")).alias("_c"),
        F.max((F.col("type") == "d").cast("int")).alias("_d"),
    )
    return per_day.filter(F.col("_c") != F.col("_d")).select(
        *KEYS, "reportdate", F.when(F.col("_c") == 1, "c").otherwise("d").alias("present_in")
    )


def feed_state_daily_totals(daily: DataFrame) -> DataFrame:
    """Daily cases and deaths per state over every feed row, with the part
    reported without a county (``00000``)."""
    is_c = F.col("type") == "c"
    is_d = F.col("type") == "d"
    unallocated = F.col("countyfips") == "00000"
    q = F.col("quantity")
    return daily.groupBy("statefips", "reportdate").agg(
        F.sum(F.when(is_c, q)).alias("cases"),
        F.sum(F.when(is_d, q)).alias("deaths"),
        F.sum(F.when(is_c & unallocated, q)).alias("unallocated_cases"),
        F.sum(F.when(is_d & unallocated, q)).alias("unallocated_deaths"),
    )


def feed_daily_facts(daily: DataFrame, county_geography: DataFrame, state_geography: DataFrame) -> DataFrame:
    """Daily facts straight from the feeds and the sheets: known counties with
    their state's region, division and postal code, cases and deaths joined on
    county and day. All joins are inner, and merge joins: Spark takes a feed's
    array of totals for a single value and would send all days to every task."""
    counties = county_geography.join(
        state_geography.select("statefips", "regionname", "divisionname", "statecode"), "statefips"
    )
    cases = daily.filter(F.col("type") == "c").select(*KEYS, "reportdate", F.col("quantity").alias("cases"))
    deaths = daily.filter(F.col("type") == "d").select(*KEYS, "reportdate", F.col("quantity").alias("deaths"))
    return (
        cases.join(counties.hint("merge"), KEYS)
        .join(deaths.hint("merge"), KEYS + ["reportdate"])
        .select(
            "regionname", "divisionname", "statefips", "statecode", "countyfips", "countyname",
            "reportdate", "cases", "deaths",
        )
    )


# DuckDB SQL stating what the feed jobs return, over the input tables. Rows
# are told apart by their position in the feed; the running totals are
# differenced with lag() in column (here: date) order.
def daily_counts_cte(table: str, tag: str) -> str:
    state = _S.pad("coalesce(CAST(f.state_fips AS VARCHAR), '')", 2)
    county = _S.pad("coalesce(CAST(f.county_fips AS VARCHAR), '')", 5)
    return f"""{tag}_f AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {table}),
{tag}_cells AS MATERIALIZED (
  SELECT rid, header, v, {_S.feed_date("header")} AS reportdate
  FROM (UNPIVOT {tag}_f ON COLUMNS('^d_') INTO NAME header VALUE v)),
{tag}_width AS (SELECT count(DISTINCT header) AS n FROM {tag}_cells),
{tag}_good AS (
  SELECT rid FROM {tag}_cells GROUP BY rid HAVING count(*) = (SELECT n FROM {tag}_width)),
{tag}_daily AS (
  SELECT {state} AS statefips, {county} AS countyfips, c.reportdate,
         CAST(c.v - coalesce(lag(c.v) OVER (PARTITION BY c.rid ORDER BY c.reportdate), 0) AS BIGINT) AS quantity,
         '{tag}' AS type
  FROM {tag}_cells c JOIN {tag}_good USING (rid) JOIN {tag}_f f USING (rid)
  WHERE f.county_name IS NOT NULL AND f.state IS NOT NULL)"""


DAILY_CTE = (
    daily_counts_cte("cases_feed", "c") + ",\n" + daily_counts_cte("deaths_feed", "d")
    + ",\ndaily AS (SELECT * FROM c_daily UNION ALL SELECT * FROM d_daily)"
)

DAILY_COUNTS_SQL = f"WITH {daily_counts_cte('cases_feed', 'c')}\nSELECT * FROM c_daily"

INGEST_FEEDS_SQL = f"WITH {DAILY_CTE}\nSELECT * FROM daily"

NEGATIVE_DAILY_CORRECTIONS_SQL = f"WITH {DAILY_CTE}\nSELECT * FROM daily WHERE quantity < 0"

FEED_STATE_DAILY_TOTALS_SQL = f"WITH {DAILY_CTE}\n" + """SELECT statefips, reportdate,
  CAST(sum(CASE WHEN type = 'c' THEN quantity END) AS BIGINT) AS cases,
  CAST(sum(CASE WHEN type = 'd' THEN quantity END) AS BIGINT) AS deaths,
  CAST(sum(CASE WHEN type = 'c' AND countyfips = '00000' THEN quantity END) AS BIGINT) AS unallocated_cases,
  CAST(sum(CASE WHEN type = 'd' AND countyfips = '00000' THEN quantity END) AS BIGINT) AS unallocated_deaths
FROM daily GROUP BY statefips, reportdate"""


def _with_geography(cte: str) -> str:
    return f"WITH {cte},\n{COUNTY_GEOGRAPHY_CTE}\n"


UNKNOWN_FEED_COUNTIES_SQL = _with_geography(DAILY_CTE) + """SELECT type, statefips, countyfips, count(*) AS days,
  CAST(sum(quantity) AS BIGINT) AS total
FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM county_geography g WHERE g.statefips IS NOT DISTINCT FROM d.statefips
                  AND g.countyfips IS NOT DISTINCT FROM d.countyfips)
GROUP BY type, statefips, countyfips"""

ONE_FEED_COUNTY_DAYS_SQL = _with_geography(DAILY_CTE) + """SELECT statefips, countyfips, reportdate,
  CASE WHEN bool_or(type = 'c') THEN 'c' ELSE 'd' END AS present_in
FROM daily d
WHERE EXISTS (SELECT 1 FROM county_geography g WHERE g.statefips = d.statefips AND g.countyfips = d.countyfips)
GROUP BY statefips, countyfips, reportdate
HAVING bool_or(type = 'c') <> bool_or(type = 'd')"""

FEED_DAILY_FACTS_SQL = (
    f"WITH {DAILY_CTE},\n{COUNTY_GEOGRAPHY_CTE},\n{STATE_ROWS_CTE},\n{SHEET_LEVELS_CTE},\n{STATE_GEOGRAPHY_CTE}\n"
    + """SELECT s.regionname, s.divisionname, g.statefips, s.statecode, g.countyfips, g.countyname, c.reportdate,
  c.quantity AS cases, d.quantity AS deaths
FROM county_geography g JOIN state_geography s ON s.statefips = g.statefips
JOIN daily c ON c.type = 'c' AND c.statefips = g.statefips AND c.countyfips = g.countyfips
JOIN daily d ON d.type = 'd' AND d.statefips = c.statefips AND d.countyfips = c.countyfips AND d.reportdate = c.reportdate"""
)


def feed_headers_cte(table: str, tag: str) -> str:
    """Every date header of a feed with its ordinal, date and emptiness, and
    the null-keeping cells; needs ``daily_counts_cte`` of the same feed."""
    return f"""{tag}_all AS (FROM {tag}_f UNPIVOT INCLUDE NULLS (v FOR header IN (COLUMNS(\'^d_\')))),
{tag}_ord AS (SELECT column_name AS header, CAST(row_number() OVER () - 4 AS INTEGER) AS ordinal
              FROM (DESCRIBE {table})),
{tag}_hdr AS (
  SELECT o.header, o.ordinal, {_S.feed_date("o.header")} AS reportdate, count(a.v) = 0 AS all_null
  FROM {tag}_ord o LEFT JOIN {tag}_all a USING (header) WHERE o.ordinal >= 1 GROUP BY o.header, o.ordinal)"""


FEED_HEADERS_CTE = (
    f"{daily_counts_cte('cases_feed', 'c')},\n{feed_headers_cte('cases_feed', 'c')},\n"
    f"{daily_counts_cte('deaths_feed', 'd')},\n{feed_headers_cte('deaths_feed', 'd')},\n"
    "hdr AS (SELECT \'c\' AS type, * FROM c_hdr UNION ALL SELECT \'d\' AS type, * FROM d_hdr)"
)

EMPTY_FEED_DATES_SQL = f"WITH {FEED_HEADERS_CTE}\nSELECT type, header, reportdate FROM hdr WHERE all_null"

FEED_DATE_HEADERS_SQL = f"WITH {FEED_HEADERS_CTE}\n" + """SELECT type, ordinal, header, reportdate, all_null,
  CASE WHEN reportdate IS NULL THEN 'unreadable'
       WHEN row_number() OVER (PARTITION BY type, reportdate ORDER BY ordinal) > 1 THEN 'repeated'
       WHEN reportdate < max(reportdate) OVER (PARTITION BY type ORDER BY ordinal
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'out_of_order'
  END AS problem
FROM hdr"""


def _incomplete(table: str, tag: str) -> str:
    state = _S.pad("coalesce(CAST(f.state_fips AS VARCHAR), \'\')", 2)
    county = _S.pad("coalesce(CAST(f.county_fips AS VARCHAR), \'\')", 5)
    return f"""SELECT \'{tag}\' AS type, {state} AS statefips, {county} AS countyfips, f.county_name AS countyname,
  CAST(coalesce(m.n, 0) + CAST(f.county_name IS NULL AS INTEGER) + CAST(f.state IS NULL AS INTEGER) AS BIGINT)
    AS missing_cells
FROM {tag}_f f LEFT JOIN (
  SELECT rid, count(*) FILTER (WHERE v IS NULL) AS n FROM {tag}_all
  WHERE header IN (SELECT header FROM {tag}_hdr WHERE NOT all_null) GROUP BY rid) m USING (rid)
WHERE coalesce(m.n, 0) + CAST(f.county_name IS NULL AS INTEGER) + CAST(f.state IS NULL AS INTEGER) > 0"""


INCOMPLETE_FEED_ROWS_SQL = (
    f"WITH {FEED_HEADERS_CTE}\n{_incomplete('cases_feed', 'c')}\nUNION ALL\n{_incomplete('deaths_feed', 'd')}"
)


def _repeated(table: str, tag: str) -> str:
    state = _S.pad("coalesce(CAST(w.whole.state_fips AS VARCHAR), \'\')", 2)
    county = _S.pad("coalesce(CAST(w.whole.county_fips AS VARCHAR), \'\')", 5)
    return f"""SELECT \'{tag}\' AS type, {state} AS statefips, {county} AS countyfips, count(*) AS row_count,
  count(DISTINCT w.whole) = 1 AS identical
FROM (SELECT row_number() OVER () AS rid, t AS whole FROM {table} t) w
WHERE w.rid IN (SELECT rid FROM {tag}_good) AND w.whole.county_name IS NOT NULL AND w.whole.state IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""


REPEATED_FEED_KEYS_SQL = (
    f"WITH {daily_counts_cte('cases_feed', 'c')},\n{daily_counts_cte('deaths_feed', 'd')}\n"
    f"{_repeated('cases_feed', 'c')}\nUNION ALL\n{_repeated('deaths_feed', 'd')}"
)
