"""The warehouse: eight tables refreshed from staged files in a fixed order.

Each load step builds its rows from a staged input read back with the load
rules, then **writes, audits and publishes** its table:

1. the rows are written once, as a new version nobody reads yet;
2. key, null and length checks run on the written Parquet (column-pruned);
3. if they pass, the version becomes the run's table; if not, an empty one does
   (the table is left empty, as a truncate-then-fail would leave it), one error
   row is logged and the step reports ``failed``.

A failed step never stops the steps after it. All tables of a run go live in
one step at its end, so readers see the earlier refresh or this one, never a
mixture. Every finished step is recorded in a journal under the warehouse
folder with the versions it wrote, so any later session can finish a run that
stopped: it skips what is recorded and redoes the rest.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import CapturedException

from placetally import schemas
from placetally.operators.aggregates import annual_average, distinct_dimension
from placetally.operators.joins import semi_join_known_keys, update_from_aggregate
from placetally.operators.projection import route_by_measure, sort_dimension
from placetally.operators.quality import check_columns, check_primary_key, first_violation
from placetally.plans.geography import (
    COUNTY_GEOGRAPHY_CTE,
    POPULATION_CTE,
    SHEET_LEVELS_CTE,
    STATE_GEOGRAPHY_CTE,
    STATE_ROWS_CTE,
)
from placetally.plans.feeds import DAILY_CTE
from placetally.plans.staged import DAILY_CLASSIFIED_CTE
from placetally.schemas import TableSpec
from placetally.sources import store
from placetally.sources.staged import accepted_records, classify_lines, rejected_lines

KEYS = ["statefips", "countyfips"]
MESSAGE_CHARS = 250
# The fact tables are bucketed alike on their whole key, so the facts view
# joins cases to deaths without shuffling either. The key is unique, so no
# bucket can hold more than its share however the counties differ in size.
FACT_KEY = ("statefips", "countyfips", "reportdate")
BUCKETED = {"cases": FACT_KEY, "deaths": FACT_KEY}
# Rows that a bucket of a fact table holds at most, as long as the number of
# buckets (a power of two, so that tables of different age still fit together)
# stays within these bounds.
BUCKET_ROWS, FEWEST_BUCKETS, MOST_BUCKETS = 4_000_000, 8, 32_768
DIVISOR_YEARS = 4


class StepFailure(Exception):
    """A load step that could not publish its table."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code
        self.message = message[:MESSAGE_CHARS]


@dataclass
class StagedInputs:
    """What a warehouse refresh reads.

    The four staged layouts are numbered lines (``file_name, line_no,
    raw_line``, line 1 of each file a header), or ``None`` when the job that
    writes the file did not produce it; ``errors`` says why, by layout name.
    ``mortality`` holds monthly all-cause deaths (``statefips, countyfips,
    deaths``).
    """

    state_geography: DataFrame | None
    county_geography: DataFrame | None
    population: DataFrame | None
    daily: DataFrame | None
    mortality: DataFrame | None
    errors: dict[str, str] = field(default_factory=dict)


def bucket_count(rows: int) -> int:
    """How many buckets fact tables of about ``rows`` rows get."""
    buckets = FEWEST_BUCKETS
    while buckets < MOST_BUCKETS and buckets * BUCKET_ROWS < rows:
        buckets *= 2
    return buckets


def _cast_to(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*[F.col(c.name).cast(schemas._TYPES[c.type]).alias(c.name) for c in spec.columns])


class Warehouse:
    """The eight tables, the error log and the load journal under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = store.TableStore(spark, f"{self.root}/tables")

    def table(self, name: str) -> DataFrame:
        return self.tables.read(name, schemas.TABLES[name].schema)

    def rows(self, name: str) -> int:
        return self.table(name).count()

    def empty(self, *names: str) -> None:
        """Leave the named tables without rows, all in one step."""
        self.tables.commit({
            name: self.tables.stage(name, self.spark.createDataFrame([], schemas.TABLES[name].schema)) for name in names
        })

    def create_schema(self) -> None:
        """Drop and recreate the eight tables, empty, in one step. The error log
        stays, and so do versions that earlier readers still use."""
        self.empty(*(spec.name for spec in schemas.WAREHOUSE_TABLES))

    def fork(self, root: str) -> Warehouse:
        """A warehouse of its own under ``root`` that starts with this one's
        tables and error log; changes to either leave the other as it is."""
        copy = Warehouse(self.spark, root)
        copy.tables = self.tables.fork(copy.tables.root)
        self.error_log().write.partitionBy("run_id", "step_no").parquet(f"{copy.root}/error_log")
        return copy

    def stage_checked(self, name: str, df: DataFrame, buckets: int | None = None) -> tuple[dict, int]:
        """Write and audit ``df`` as a version of table ``name`` that is not
        yet live; raises ``StepFailure`` when a check fails. Fact tables keep
        their number of buckets unless another is given."""
        spec = schemas.TABLES[name]
        buckets = buckets or (self.tables.version(name) or {}).get("buckets", FEWEST_BUCKETS)
        version = self.tables.stage(name, _cast_to(df, spec), BUCKETED.get(name, ()), buckets)
        written = self.tables.open(version, spec.schema)
        rows, clean = self._audit(written, spec)
        if not clean:
            raise StepFailure(*self._first_problem(written, spec))
        return version | {"rows": rows}, rows

    def publish(self, name: str, df: DataFrame, buckets: int | None = None) -> int:
        """Load ``df`` as table ``name``: the checked version replaces the live
        one; after a failed check the table is empty and ``StepFailure`` raised."""
        try:
            version, rows = self.stage_checked(name, df, buckets)
        except StepFailure:
            self.empty(name)
            raise
        self.tables.commit({name: version})
        return rows

    @staticmethod
    def _audit(written: DataFrame, spec: TableSpec) -> tuple[int, bool]:
        """Row count and whether every key, null and length rule holds, in one
        aggregation (partial per task, then one row per key value)."""
        per_key = [F.count(F.lit(1)).alias("_n")]
        for c in spec.columns:
            if not c.nullable and c.name not in spec.key:
                per_key.append(F.max(F.col(c.name).isNull().cast("int")).alias(f"_null_{c.name}"))
            if c.max_chars is not None:
                per_key.append(F.max(F.length(F.col(c.name).cast("string"))).alias(f"_len_{c.name}"))
        grouped = written.groupBy(*spec.key).agg(*per_key)
        broken = (F.col("_n") > 1)
        for k in spec.key:
            broken = broken | F.col(k).isNull()
        for c in spec.columns:
            if not c.nullable and c.name not in spec.key:
                broken = broken | (F.col(f"_null_{c.name}") == 1)
            if c.max_chars is not None:
                broken = broken | (F.col(f"_len_{c.name}") > c.max_chars)
        summary = grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.coalesce(F.max(broken.cast("int")), F.lit(0)).alias("broken"),
        ).first()
        return int(summary["rows"]), summary["broken"] == 0

    @staticmethod
    def _first_problem(written: DataFrame, spec: TableSpec) -> tuple[str, str] | None:
        """The first key, null or length violation of a written table, found
        in one job over its key and limited columns."""
        keys = check_primary_key(written, spec.key, spec.name).select(
            F.lit("key").alias("kind"), F.lit(None).cast("string").alias("column_name"), "key_value",
            F.col("row_count").cast("int").alias("n"),
        )
        cols = check_columns(written, spec).select(
            F.col("problem").alias("kind"), "column_name", "key_value", F.col("value_chars").alias("n"),
        )
        found = first_violation(keys.unionByName(cols))
        if not found:
            return None
        v = found[0]
        if v["kind"] == "key":
            return (
                "PRIMARY_KEY_VIOLATION",
                f"{spec.name}: key ({', '.join(spec.key)}) = '{v['key_value']}' "
                f"is held by {v['n']} rows or has a null part",
            )
        if v["kind"] == "null":
            return ("NOT_NULL_VIOLATION", f"{spec.name}.{v['column_name']} is null (key '{v['key_value']}')")
        return (
            "VALUE_TOO_LONG",
            f"{spec.name}.{v['column_name']} has {v['n']} characters, over the limit (key '{v['key_value']}')",
        )

    # error log: one small Parquet folder per run and step, written once

    def log_error(self, run_id: str, step_no: int, step: str, code: str, message: str) -> None:
        path = f"{self.root}/error_log/run_id={run_id}/step_no={step_no}"
        if store.exists(self.spark, f"{path}/_SUCCESS"):
            return
        row = [(step, _dt.datetime.now(), code, message[:MESSAGE_CHARS])]
        self.spark.createDataFrame(row, schemas.ERROR_LOG.schema).write.mode("overwrite").parquet(path)

    def error_log(self) -> DataFrame:
        path = f"{self.root}/error_log"
        schema = T.StructType([*schemas.ERROR_LOG.schema.fields]).add("run_id", T.StringType()).add("step_no", T.IntegerType())
        if not store.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def scratch(self, purpose: str) -> str:
        return f"{self.root}/_scratch/{purpose}-{uuid.uuid4().hex[:12]}"


def staged_lines(inputs: StagedInputs, layout: schemas.StagedLayout) -> DataFrame:
    """The lines of a staged layout; fails with the reason if there are none."""
    lines = getattr(inputs, layout.name)
    if lines is None:
        cause = inputs.errors.get(layout.name)
        raise StepFailure("STAGED_FILE_MISSING", f"the staged {layout.name.replace('_', ' ')} file is missing" + (f": {cause}" if cause else ""))
    return lines


def _accepted(inputs: StagedInputs, layout: schemas.StagedLayout) -> DataFrame:
    return accepted_records(classify_lines(staged_lines(inputs, layout), layout), layout)


def load_regions(w: Warehouse, inputs: StagedInputs, **_) -> int:
    geo = _accepted(inputs, schemas.STATE_GEOGRAPHY)
    rows = distinct_dimension(geo, {"region": "regionid", "regionname": "regionname"})
    return w.publish("regions", sort_dimension(rows, ["regionid"]))


def load_divisions(w: Warehouse, inputs: StagedInputs, **_) -> int:
    geo = _accepted(inputs, schemas.STATE_GEOGRAPHY)
    rows = distinct_dimension(geo, {"division": "divisionid", "divisionname": "divisionname"})
    return w.publish("divisions", sort_dimension(rows, ["divisionid"]))


def load_states(w: Warehouse, inputs: StagedInputs, **_) -> int:
    geo = _accepted(inputs, schemas.STATE_GEOGRAPHY)
    rows = distinct_dimension(geo, ["statefips", "statecode", "statename"])
    return w.publish("states", sort_dimension(rows, ["statefips"]))


def load_counties(w: Warehouse, inputs: StagedInputs, **_) -> int:
    """Copies every accepted record, repeats included, so a repeated county
    fails the key check."""
    geo = _accepted(inputs, schemas.COUNTY_GEOGRAPHY)
    return w.publish("counties", sort_dimension(geo.select("statefips", "countyfips", "countyname"), KEYS))


def load_bridge(w: Warehouse, inputs: StagedInputs, **_) -> int:
    geo = _accepted(inputs, schemas.STATE_GEOGRAPHY)
    rows = distinct_dimension(geo, {"region": "regionid", "division": "divisionid", "statefips": "statefips"})
    return w.publish("bridge", sort_dimension(rows, ["regionid", "divisionid", "statefips"]))


def load_cases_deaths(w: Warehouse, inputs: StagedInputs, loaddate: _dt.datetime | None = None, **_) -> int:
    """Cases and deaths of known counties from the staged daily files.

    The lines are parsed once into a scratch Parquet table (which also cuts
    the lineage back to the text files); rejects go to the quarantine table;
    each fact table then reads only its own type from the scratch table.
    A failed cases load leaves the deaths table empty as well.
    """
    lines = staged_lines(inputs, schemas.DAILY)
    scratch = w.scratch("daily_classified")
    classify_lines(lines, schemas.DAILY).write.parquet(scratch)
    try:
        classified = w.spark.read.parquet(scratch)
        w.tables.replace("daily_rejects", rejected_lines(classified))
        accepted = accepted_records(classified, schemas.DAILY)
        known = semi_join_known_keys(accepted, w.table("counties"), KEYS)
        buckets = bucket_count(classified.count())
        cases, deaths = route_by_measure(known)
        facts = ["statefips", "countyfips", "reportdate", "quantity"]
        stamp = F.lit(loaddate or _dt.datetime.now()).cast("timestamp").alias("loaddate")
        try:
            written = w.publish("cases", cases.select(*facts, stamp), buckets)
        except StepFailure:
            w.empty("deaths")
            raise
        stamp = F.lit(loaddate or _dt.datetime.now()).cast("timestamp").alias("loaddate")
        return written + w.publish("deaths", deaths.select(*facts, stamp), buckets)
    finally:
        # The parsed lines were this step's own scratch copy of the largest
        # input; both tables are written (or failed) by now.
        store.remove_own(w.spark, scratch)


def load_population(w: Warehouse, inputs: StagedInputs, **_) -> int:
    population = _accepted(inputs, schemas.POPULATION)
    known = semi_join_known_keys(population, w.table("counties"), KEYS)
    rows = known.select(
        *KEYS, "pop2010", "pop2019", F.lit(None).cast("double").alias("annual_avg_all_deaths")
    )
    return w.publish("census", rows)


def update_average_deaths(w: Warehouse, inputs: StagedInputs, **_) -> int:
    """Rewrite every census row with ``sum(deaths) / 4`` of its county's
    mortality rows (null when it has none). The new version is built from
    the live one, which stays readable until the new one is committed."""
    if inputs.mortality is None:
        raise StepFailure("INPUT_MISSING", "the mortality table is missing")
    average = annual_average(inputs.mortality, KEYS, "deaths", DIVISOR_YEARS, "annual_avg_all_deaths")
    census = w.table("census")
    updated = update_from_aggregate(census, average, KEYS, "annual_avg_all_deaths")
    return w.publish("census", updated)


# (step name, function, tables it replaces, table whose rows it reports)
STEPS: tuple[tuple[str, Callable[..., int], tuple[str, ...]], ...] = (
    ("load_regions", load_regions, ("regions",)),
    ("load_divisions", load_divisions, ("divisions",)),
    ("load_states", load_states, ("states",)),
    ("load_counties", load_counties, ("counties",)),
    ("load_bridge", load_bridge, ("bridge",)),
    ("load_cases_deaths", load_cases_deaths, ("cases", "deaths")),
    ("load_population", load_population, ("census",)),
    ("update_average_deaths", update_average_deaths, ("census",)),
)
STEP_NAMES = [s[0] for s in STEPS]

# What a run's journal notes besides its steps: the state of its inputs, and
# that its tables are live.
STATE, LIVE = "inputs", "live"
RESULT_SCHEMA = "step string, step_no int, status string, rows_written bigint, error_message string"


def _error_code(exc: Exception) -> str:
    if isinstance(exc, (CapturedException, PySparkException)):
        condition = exc.getCondition() if hasattr(exc, "getCondition") else None
        if condition:
            return str(condition)
    return type(exc).__name__


def run_step(w: Warehouse, inputs: StagedInputs, run_id: str, step_no: int,
             loaddate: _dt.datetime | None = None) -> dict:
    """Run one step; on failure log it and leave its tables empty."""
    name, fn, tables = STEPS[step_no - 1]
    try:
        rows = fn(w, inputs, loaddate=loaddate)
        return {"step": name, "step_no": step_no, "status": "ok", "rows_written": rows, "error_message": None}
    except StepFailure as exc:  # a failed check has emptied its own table
        code, message = exc.code, exc.message
        stale = code == "STAGED_FILE_MISSING"
    except Exception as exc:  # any Spark or I/O error fails the step, not the run
        code, message = _error_code(exc), str(exc).strip().splitlines()[0] if str(exc).strip() else repr(exc)
        stale = name != "update_average_deaths"  # which leaves the table it updates as it was
    if stale:
        w.empty(*tables)
    message = message[:MESSAGE_CHARS]
    w.log_error(run_id, step_no, name, code, message)
    rows = sum(w.rows(t) for t in tables)
    return {"step": name, "step_no": step_no, "status": "failed", "rows_written": rows, "error_message": message}


def run_data_load(
    spark: SparkSession,
    root: str,
    inputs: StagedInputs,
    run_id: str | None = None,
    loaddate: _dt.datetime | None = None,
    after_step: Callable[[int, dict], None] | None = None,
    inputs_state: str = "",
) -> DataFrame:
    """Refresh the whole warehouse under ``root``: the eight steps in order.

    Steps already recorded in the journal of ``run_id`` are skipped, so
    calling again with the id of a stopped run finishes it. ``after_step`` is
    called with each step's number and result once it is recorded.
    ``inputs_state`` names the state of the inputs that the run reads; it is
    kept with the run and, once that is live, with the tables.
    Returns one row per step: ``step, step_no, status, rows_written,
    error_message``.
    """
    run_id = run_id or new_run_id()
    w = Warehouse(spark, root)
    journal = store.Journal(spark, w.root, run_id)
    done = journal.finished()
    if journal.noted(STATE) is None:
        journal.note(STATE, inputs_state)
    if journal.noted(LIVE) is not None:
        return _results(spark, [done[n] for n in sorted(done)])
    w.tables.begin({name: version for n in sorted(done) for name, version in done[n]["versions"].items()})
    results = []
    # The small staged dimension files are read by several steps each; keep
    # their lines in memory for the run (recomputed if an executor is lost).
    reused = [df for df in (inputs.state_geography, inputs.county_geography, inputs.population) if df is not None]
    for df in reused:
        df.cache()
    try:
        for step_no in range(1, len(STEPS) + 1):
            if step_no in done:
                results.append(done[step_no])
                continue
            before = dict(w.tables.pending)
            result = run_step(w, inputs, run_id, step_no, loaddate)
            result["versions"] = {name: v for name, v in w.tables.pending.items() if v != before.get(name)}
            journal.record(step_no, result)
            results.append(result)
            if after_step is not None:
                after_step(step_no, result)
    finally:
        for df in reused:
            df.unpersist()
    w.tables.publish({STATE: inputs_state, "run": run_id})
    journal.note(LIVE, "")
    return _results(spark, results)


def _results(spark: SparkSession, results: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["step"], r["step_no"], r["status"], r["rows_written"], r["error_message"]) for r in results],
        RESULT_SCHEMA,
    )


def new_run_id() -> str:
    return f"run-{_dt.datetime.now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def stopped_run(spark: SparkSession, root: str, inputs_state: str = "") -> str | None:
    """The newest run under ``root`` if it stopped before its tables went live
    and read inputs in the same state; a run over other inputs is given up."""
    runs = store.list_names(spark, f"{root.rstrip('/')}/_runs")
    journal = store.Journal(spark, root, runs[-1]) if runs else None
    if journal and journal.noted(LIVE) is None and journal.noted(STATE) == inputs_state:
        return runs[-1]
    return None


def resume_data_load(spark: SparkSession, root: str, inputs: StagedInputs, loaddate: _dt.datetime | None = None,
                     inputs_state: str = "") -> DataFrame:
    """Finish the newest run under ``root`` if it stopped. If it is complete,
    nothing is redone and its recorded steps are returned; a warehouse without
    a run over these inputs gets one."""
    runs = store.list_names(spark, f"{root.rstrip('/')}/_runs")
    complete = runs and store.Journal(spark, root, runs[-1]).noted(LIVE) is not None
    same = complete and store.Journal(spark, root, runs[-1]).noted(STATE) == inputs_state
    run_id = runs[-1] if same else stopped_run(spark, root, inputs_state)
    return run_data_load(spark, root, inputs, run_id=run_id, loaddate=loaddate, inputs_state=inputs_state)


# DuckDB SQL stating what the warehouse holds after a full refresh, over the
# input tables: each staged file as it reads back, each table's rows, and the
# table left empty when its checks fail.
def _checked_cte(spec: TableSpec, rows: str, extra: str = "TRUE") -> str:
    key_null = " OR ".join(f"{k} IS NULL" for k in spec.key)
    bad = [f"{c.name} IS NULL" for c in spec.columns if not c.nullable]
    bad += [f"length({c.name}) > {c.max_chars}" for c in spec.columns if c.max_chars and c.type == "string"]
    return f"""{spec.name}_ok AS (
  SELECT NOT EXISTS (SELECT 1 FROM {rows} GROUP BY {', '.join(spec.key)} HAVING count(*) > 1 OR {key_null})
     AND NOT EXISTS (SELECT 1 FROM {rows} WHERE {' OR '.join(bad)}) AS ok),
{spec.name} AS (SELECT * FROM {rows} WHERE (SELECT ok FROM {spec.name}_ok) AND {extra})"""


def _staged_cte(name: str, source: str, layout: schemas.StagedLayout, only_if: str = "TRUE") -> str:
    """A staged file as the load reads it back: empty text is null, and rows
    that are all null or over a limit are rejected."""
    cols = []
    for f in layout.fields:
        cols.append(f"NULLIF({f.name}, '') AS {f.name}" if f.kind == "text" else f.name)
    all_null = " AND ".join(f"{f.name} IS NULL" for f in layout.fields)
    limits = " AND ".join(
        f"coalesce(length({f.name}), 0) <= {f.max_chars}" for f in layout.fields if f.kind == "text"
    )
    return f"""{name} AS (
  SELECT * FROM (SELECT {', '.join(cols)} FROM {source} WHERE {only_if})
  WHERE NOT ({all_null}) AND {limits})"""


def _warehouse_cte(daily_source: str = DAILY_CLASSIFIED_CTE) -> str:
    """The refreshed tables as CTEs; ``daily_source`` defines
    ``daily_accepted``, the accepted staged daily records."""
    known = "EXISTS (SELECT 1 FROM counties k WHERE k.statefips = a.statefips AND k.countyfips = a.countyfips)"
    parts = [
        STATE_ROWS_CTE, SHEET_LEVELS_CTE, STATE_GEOGRAPHY_CTE, COUNTY_GEOGRAPHY_CTE, POPULATION_CTE,
        daily_source,
        _staged_cte(
            "staged_state", "state_geography", schemas.STATE_GEOGRAPHY,
            "NOT EXISTS (SELECT 1 FROM sheet_states WHERE statecode IS NULL)",
        ),
        _staged_cte("staged_county", "county_geography", schemas.COUNTY_GEOGRAPHY),
        _staged_cte("staged_population", "population", schemas.POPULATION),
        "regions_rows AS (SELECT DISTINCT region AS regionid, regionname FROM staged_state)",
        _checked_cte(schemas.REGIONS, "regions_rows"),
        "divisions_rows AS (SELECT DISTINCT division AS divisionid, divisionname FROM staged_state)",
        _checked_cte(schemas.DIVISIONS, "divisions_rows"),
        "states_rows AS (SELECT DISTINCT statefips, statecode, statename FROM staged_state)",
        _checked_cte(schemas.STATES, "states_rows"),
        _checked_cte(schemas.COUNTIES, "staged_county"),
        "bridge_rows AS (SELECT DISTINCT region AS regionid, division AS divisionid, statefips FROM staged_state)",
        _checked_cte(schemas.BRIDGE, "bridge_rows"),
        f"""cases_rows AS (SELECT a.statefips, a.countyfips, a.reportdate, a.quantity FROM daily_accepted a
  WHERE a.type = 'c' AND {known})""",
        _checked_cte(schemas.CASES, "cases_rows"),
        f"""deaths_rows AS (SELECT a.statefips, a.countyfips, a.reportdate, a.quantity FROM daily_accepted a
  WHERE a.type = 'd' AND {known})""",
        _checked_cte(schemas.DEATHS, "deaths_rows", "(SELECT ok FROM cases_ok)"),
        f"""census_rows AS (SELECT a.statefips, a.countyfips, a.pop2010, a.pop2019, CAST(NULL AS DOUBLE) AS annual_avg_all_deaths
  FROM staged_population a WHERE {known})""",
        _checked_cte(schemas.CENSUS, "census_rows").replace("census AS (", "census_loaded AS ("),
        """census AS (
  SELECT c.statefips, c.countyfips, c.pop2010, c.pop2019,
         (SELECT sum(m.deaths) / 4.0 FROM mortality m
          WHERE m.statefips = c.statefips AND m.countyfips = c.countyfips) AS annual_avg_all_deaths
  FROM census_loaded c)""",
    ]
    return "WITH " + ",\n".join(parts) + "\n"


WAREHOUSE_CTE = _warehouse_cte()

# The warehouse refreshed from the daily files of both wide feeds instead of
# the landed staged files: feed rows whose padded codes fit the staged limits.
FEED_WAREHOUSE_CTE = _warehouse_cte(
    DAILY_CTE + """,
daily_accepted AS (
  SELECT statefips, countyfips, reportdate, quantity, type FROM daily
  WHERE length(statefips) <= 2 AND length(countyfips) <= 5)"""
)

LOAD_REGIONS_SQL = WAREHOUSE_CTE + "SELECT * FROM regions"
LOAD_DIVISIONS_SQL = WAREHOUSE_CTE + "SELECT * FROM divisions"
LOAD_STATES_SQL = WAREHOUSE_CTE + "SELECT * FROM states"
LOAD_COUNTIES_SQL = WAREHOUSE_CTE + "SELECT * FROM counties"
LOAD_BRIDGE_SQL = WAREHOUSE_CTE + "SELECT * FROM bridge"
LOAD_CASES_DEATHS_SQL = WAREHOUSE_CTE + (
    "SELECT 'cases' AS table_name, * FROM cases UNION ALL SELECT 'deaths' AS table_name, * FROM deaths"
)
# The streaming load ends with the same fact rows (its quantities per key).
STREAMED_CASES_DEATHS_SQL = LOAD_CASES_DEATHS_SQL
LOAD_POPULATION_SQL = WAREHOUSE_CTE + "SELECT * FROM census_loaded"
UPDATE_AVERAGE_DEATHS_SQL = WAREHOUSE_CTE + "SELECT * FROM census"
