"""What the jobs of one input folder share, within a session and across sessions.

The refreshed warehouse of an input folder is stored in a place that every
session finds again. A job reads it as it is as long as the input tables it
was loaded from are in the state they were in; otherwise it is refreshed in
place first. A refresh that stopped is finished by whichever session needs the
warehouse next. Jobs that change tables (single-step loads, merges, streaming
loads) work on a fork or a private warehouse, so the shared one always holds
exactly one full refresh.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placetally.plans import feeds, geography
from placetally.plans import warehouse as plan
from placetally.plans.warehouse import StagedInputs, Warehouse, new_run_id, run_step
from placetally.session import fresh_folder, lasting_folder
from placetally.sources import store
from placetally.sources.lines import read_lines
from placetally.sources.staged import write_csv
from placetally.sources.tables import read_table

#: The input tables that a warehouse is loaded from.
WAREHOUSE_INPUTS = ("state_sheet", "state_codes", "county_sheet", "population_estimates", "mortality", "staged_daily")
GEOGRAPHY_INPUTS = WAREHOUSE_INPUTS[:4]
#: Changes with the way tables are stored, so that older ones are loaded anew.
LAYOUT = 2
_KEPT: dict[tuple[str, str, str], list[str]] = {}


def inputs_state(spark: SparkSession, folder: str, tables: tuple[str, ...] = WAREHOUSE_INPUTS) -> str:
    """Names the present state of some input tables: it changes with any file
    that is added, replaced or removed."""
    return f"{LAYOUT}-" + store.files_state(spark, [f"{folder.rstrip('/')}/{table}.parquet" for table in tables])


def write_staged(spark: SparkSession, folder: str, name: str, df: DataFrame) -> str:
    """Write ``df`` as a staged CSV folder for ``folder`` and return its path."""
    path = fresh_folder(spark, folder, f"staged-{name}")
    write_csv(df, path)
    return path


def write_staged_files(spark: SparkSession, folder: str, builds: dict[str, Callable[[], DataFrame]]) -> dict[str, dict[str, str]]:
    """Write the staged file of every build. Returns ``paths`` and, for builds
    that failed and so leave their file missing, ``errors``."""
    files: dict[str, dict[str, str]] = {"paths": {}, "errors": {}}
    for name, build in builds.items():
        try:
            files["paths"][name] = write_staged(spark, folder, name, build())
        except Exception as exc:  # any failure is the build's result, reported by the steps that need its file
            files["errors"][name] = (str(exc).strip() or repr(exc)).splitlines()[0]
    return files


def geography_files(spark: SparkSession, folder: str) -> dict[str, dict[str, str]]:
    """The staged geography and population files of ``folder``, written once
    for each state of their inputs and found again by later sessions."""
    record = f"{lasting_folder(spark, folder, 'staged')}/{inputs_state(spark, folder, GEOGRAPHY_INPUTS)}.json"
    if not store.exists(spark, record):
        table = lambda name: read_table(spark, folder, name)
        files = write_staged_files(spark, folder, {
            "state_geography": lambda: geography.build_state_geography(table("state_sheet"), table("state_codes")),
            "county_geography": lambda: geography.build_county_geography(table("county_sheet")),
            "population": lambda: geography.build_population(table("population_estimates")),
        })
        store.write_text(spark, record, json.dumps(files))
    return json.loads(store.read_text(spark, record))


def staged_inputs(spark: SparkSession, folder: str, daily: dict[str, dict[str, str]] | None = None) -> StagedInputs:
    """What a refresh of ``folder`` reads: the staged geography and population
    files, the daily lines (the ``staged_daily`` table, unless the staged files
    of ``daily`` are given) and the mortality table."""
    files = geography_files(spark, folder)
    lines = {name: read_lines(spark, path) for name, path in files["paths"].items()}
    errors = dict(files["errors"])
    if daily is None:
        lines["daily"] = read_table(spark, folder, "staged_daily")
    elif daily["errors"]:
        errors["daily"] = "; ".join(daily["errors"].values())
    else:
        lines["daily"] = read_lines(spark, list(daily["paths"].values()))
    return StagedInputs(
        **{name: lines.get(name) for name in ("state_geography", "county_geography", "population", "daily")},
        mortality=read_table(spark, folder, "mortality"), errors=errors,
    )


def warehouse_root(spark: SparkSession, folder: str) -> str:
    """Where the warehouse of ``folder`` is stored."""
    return lasting_folder(spark, folder, "warehouse")


def refresh(spark: SparkSession, folder: str, resume: bool = False) -> tuple[Warehouse, DataFrame]:
    """Refresh the warehouse of ``folder`` in place, or with ``resume`` finish
    the refresh that stopped. Returns it and a row per step."""
    # The state is read before the inputs: a change during the load shows later.
    state, root = inputs_state(spark, folder), warehouse_root(spark, folder)
    run = plan.resume_data_load if resume else plan.run_data_load
    results = run(spark, root, staged_inputs(spark, folder), inputs_state=state)
    return Warehouse(spark, root), results


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of ``folder``, loaded only if its inputs have changed."""
    w = Warehouse(spark, warehouse_root(spark, folder))
    if w.tables.snapshot["notes"].get(plan.STATE) == inputs_state(spark, folder):
        return w
    return refresh(spark, folder, resume=True)[0]


def forked_warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A private warehouse that starts with the tables of the shared one."""
    return warehouse(spark, folder).fork(fresh_folder(spark, folder, purpose))


def private_steps(spark: SparkSession, folder: str, steps: list[int]) -> Warehouse:
    """A new warehouse for ``folder`` with only ``steps`` run, in order."""
    w = Warehouse(spark, fresh_folder(spark, folder, "warehouse-steps"))
    inputs = staged_inputs(spark, folder)
    run_id = new_run_id()
    for step_no in steps:
        run_step(w, inputs, run_id, step_no)
    return w


def kept_columns(spark: SparkSession, folder: str, table: str) -> list[str]:
    """The non-empty date columns of a feed table of ``folder`` (by their
    positional names), found once per session and state of the table."""
    key = (spark.sparkContext.applicationId, f"{folder}/{table}", inputs_state(spark, folder, (table,)))
    if key not in _KEPT:
        frame = feeds.rename_by_position(read_table(spark, folder, table), feeds.ID_COLUMNS)
        _KEPT[key] = feeds.non_empty_columns(frame, frame.columns[len(feeds.ID_COLUMNS):])
    return _KEPT[key]


def daily_rows(spark: SparkSession, folder: str, counties: DataFrame | None = None) -> DataFrame:
    """Daily rows of both wide feeds, if given only of ``counties`` (not written)."""
    return feeds.ingest_feeds(
        spark, read_table(spark, folder, "cases_feed"), read_table(spark, folder, "deaths_feed"),
        (kept_columns(spark, folder, "cases_feed"), kept_columns(spark, folder, "deaths_feed")), counties,
    )
