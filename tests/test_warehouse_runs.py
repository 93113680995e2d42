"""A warehouse refresh over small staged files with hand-derived results, its
failure paths, and resuming a stopped run."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile

import pytest

from placetally import session
from placetally.jobs import context
from placetally.plans import facts, schema
from placetally.plans.warehouse import STEP_NAMES, StagedInputs, Warehouse, run_data_load
from placetally.sources import store

# Small made-up staged files: four states, four counties, daily increments.
STATE_GEO = """region,regionname,division,divisionname,statefips,statename,statecode
2,Midwest,4,West North Central,19,Iowa,IA
3,South,5,South Atlantic,11,District of Columbia,DC
3,South,5,South Atlantic,24,Maryland,MD
3,South,7,West South Central,22,Louisiana,LA"""
COUNTY_GEO = """statefips,countyfips,countyname
19,19141,O'Brien
11,11001,District Of Columbia
24,24033,Prince George'S
22,22001,Acadia"""
POPULATION = """statefips,countyfips,pop2010,pop2019
19,19141,140,130
24,24033,860,900
22,22001,610,620
35,35013,200,210"""
CASES = """statefips,countyfips,reportdate,quantity,type
19,00000,2020-01-22,0,c
19,00000,2020-01-23,1,c
19,00000,2020-01-25,0,c
19,00000,2020-01-26,1,c
19,19141,2020-01-22,5,c
19,19141,2020-01-23,3,c
19,19141,2020-01-25,-1,c
19,19141,2020-01-26,5,c
22,22001,2020-01-22,0,c
22,22001,2020-01-23,0,c
22,22001,2020-01-25,4,c
22,22001,2020-01-26,0,c"""
DEATHS = """statefips,countyfips,reportdate,quantity,type
19,19141,2020-01-22,0,d
19,19141,2020-01-23,1,d
19,19141,2020-01-24,0,d
19,19141,2020-01-25,1,d
22,22001,2020-01-22,0,d
22,22001,2020-01-23,0,d
22,22001,2020-01-24,1,d
22,22001,2020-01-25,0,d
24,24033,2020-01-22,0,d
24,24033,2020-01-23,0,d
24,24033,2020-01-24,0,d
24,24033,2020-01-25,1,d"""
MORTALITY = [("19", "19141", 10), ("19", "19141", 11), ("19", "19141", None), ("24", "24033", None)]

EXPECTED_FACTS = {
    ("Midwest", "West North Central", "19", "IA", "19141", "O'Brien", dt.date(2020, 1, 22), 5, 0),
    ("Midwest", "West North Central", "19", "IA", "19141", "O'Brien", dt.date(2020, 1, 23), 3, 1),
    ("Midwest", "West North Central", "19", "IA", "19141", "O'Brien", dt.date(2020, 1, 25), -1, 1),
    ("South", "West South Central", "22", "LA", "22001", "Acadia", dt.date(2020, 1, 22), 0, 0),
    ("South", "West South Central", "22", "LA", "22001", "Acadia", dt.date(2020, 1, 23), 0, 0),
    ("South", "West South Central", "22", "LA", "22001", "Acadia", dt.date(2020, 1, 25), 4, 0),
}


def lines(spark, **files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw_line string")


def inputs(spark, county_geo=COUNTY_GEO, cases=CASES, deaths=DEATHS):
    return StagedInputs(
        state_geography=lines(spark, **{"state.csv": STATE_GEO}),
        county_geography=lines(spark, **{"county.csv": county_geo}),
        population=lines(spark, **{"pop.csv": POPULATION}),
        daily=lines(spark, **{"casesout.csv": cases, "deathsout.csv": deaths}),
        mortality=spark.createDataFrame(MORTALITY, "statefips string, countyfips string, deaths bigint"),
    )


def statuses(result):
    return {r["step"]: (r["status"], r["rows_written"]) for r in result.collect()}


def test_refresh_gives_expected_tables(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    result = statuses(run_data_load(spark, root, inputs(spark)))
    assert result == {
        "load_regions": ("ok", 2), "load_divisions": ("ok", 3), "load_states": ("ok", 4),
        "load_counties": ("ok", 4), "load_bridge": ("ok", 4), "load_cases_deaths": ("ok", 20),
        "load_population": ("ok", 3), "update_average_deaths": ("ok", 3),
    }
    w = Warehouse(spark, root)
    census = {(r["countyfips"], r["annual_avg_all_deaths"]) for r in w.table("census").collect()}
    assert census == {("19141", 5.25), ("24033", None), ("22001", None)}
    assert {tuple(r) for r in facts.county_daily_facts(w, None).collect()} == EXPECTED_FACTS
    assert w.error_log().count() == 0


def test_repeated_county_fails_its_step_only(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    repeated = COUNTY_GEO + "\n19,19141,O'Brien"
    result = statuses(run_data_load(spark, root, inputs(spark, county_geo=repeated)))
    assert result["load_counties"] == ("failed", 0)
    assert result["load_regions"] == ("ok", 2) and result["load_bridge"] == ("ok", 4)
    assert result["load_cases_deaths"] == ("ok", 0)
    log = Warehouse(spark, root).error_log().collect()
    assert [(r["progname"], r["errcode"]) for r in log] == [("load_counties", "PRIMARY_KEY_VIOLATION")]
    assert len(log[0]["errmesg"]) <= 250


def test_failed_cases_leave_deaths_unloaded(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    repeated_day = CASES + "\n19,19141,2020-01-22,9,c"
    result = statuses(run_data_load(spark, root, inputs(spark, cases=repeated_day)))
    assert result["load_cases_deaths"] == ("failed", 0)
    w = Warehouse(spark, root)
    assert w.table("cases").count() == 0 and w.table("deaths").count() == 0
    assert result["update_average_deaths"] == ("ok", 3)


def test_null_quantity_fails_cases(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    empty_quantity = CASES + "\n19,19141,2020-02-01,,c"
    result = statuses(run_data_load(spark, root, inputs(spark, cases=empty_quantity)))
    assert result["load_cases_deaths"][0] == "failed"
    assert Warehouse(spark, root).error_log().first()["errcode"] == "NOT_NULL_VIOLATION"


def test_bad_lines_are_rejected_not_loaded(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    # Made-up damaged lines: bad date, word quantity, over-long code, all empty.
    damaged = CASES + "\n19,19141,2020-02-30,3,c\n19,19141,2020-02-01,many,c\n190,19141,2020-02-01,3,c\n,,,,"
    result = statuses(run_data_load(spark, root, inputs(spark, cases=damaged)))
    assert result["load_cases_deaths"] == ("ok", 20)
    rejects = store.TableStore(spark, f"{root}/tables").read(
        "daily_rejects", "file_name string, line_no bigint, raw_line string, reason string")
    assert sorted(r["reason"] for r in rejects.collect()) == ["all_null", "quantity", "reportdate", "statefips_length"]


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", [1, 4, 6])
def test_resume_after_stop_equals_one_run(spark, stop_after):
    clean_root = tempfile.mkdtemp(prefix="wh-")
    run_data_load(spark, clean_root, inputs(spark))
    root = tempfile.mkdtemp(prefix="wh-")

    def stop(step_no, _):
        if step_no == stop_after:
            raise Stop()

    with pytest.raises(Stop):
        run_data_load(spark, root, inputs(spark), run_id="run-1", after_step=stop)
    w = Warehouse(spark, root)
    assert w.table("regions").count() == 0  # nothing of the stopped run is visible
    # A write in progress when the run stopped: staged but never committed.
    w.tables.stage("cases", spark.createDataFrame([("99", "99999", dt.date(2020, 1, 1), 1, None)],
                                                   w.table("cases").schema))
    result = run_data_load(spark, root, inputs(spark), run_id="run-1")
    assert [r["step"] for r in result.collect()] == STEP_NAMES
    w = Warehouse(spark, root)
    clean = Warehouse(spark, clean_root)
    for table in ("regions", "divisions", "states", "counties", "bridge", "census", "cases", "deaths"):
        cols = [c for c in w.table(table).columns if c != "loaddate"]
        assert sorted(w.table(table).select(*cols).collect()) == sorted(clean.table(table).select(*cols).collect())
    assert w.error_log().count() == 0


FINISH = """
import json, sys
from pyspark.sql import SparkSession
from placetally.jobs import facts, warehouse
from placetally.plans import warehouse as plan

folder, shared = sys.argv[1:]
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
spark.sparkContext.setCheckpointDir(shared)
ran, run_step = [], plan.run_step
plan.run_step = lambda w, inputs, run_id, number, loaddate=None: ran.append(number) or run_step(w, inputs, run_id, number, loaddate)
rows = warehouse.resume_data_load(spark, folder).collect()
print("RESULT", json.dumps([ran, [r["status"] for r in rows], facts.county_daily_facts(spark, folder).count()]))
"""


def test_stopped_run_is_finished_by_another_process(spark, small, tmp_path, monkeypatch):
    """This session stops between cases and deaths, another process ends the run
    without redoing a step, and this one then reads the facts without loading."""
    monkeypatch.setattr(session, "lasting_root", lambda spark: str(tmp_path))
    publish = Warehouse.publish

    def stop(self, name, df, buckets=None):
        if name == "deaths":
            raise KeyboardInterrupt
        return publish(self, name, df, buckets)

    monkeypatch.setattr(Warehouse, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        context.warehouse(spark, small)
    out = subprocess.run([sys.executable, "-c", FINISH, small, str(tmp_path)], capture_output=True, text=True, timeout=600, check=False,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    lines = [line.split("RESULT ", 1)[1] for line in out.stdout.splitlines() if "RESULT " in line]
    assert lines, out.stderr[-2000:]
    # Any load would stop again here.
    assert json.loads(lines[0]) == [[6, 7, 8], ["ok"] * 8, facts.county_daily_facts(context.warehouse(spark, small), None).count()]


def test_readers_keep_their_snapshot_during_a_refresh(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    run_data_load(spark, root, inputs(spark))
    reader, seen = Warehouse(spark, root), []

    def look(step_no, _):
        seen.append((Warehouse(spark, root).table("cases").count(), Warehouse(spark, root).table("regions").count()))

    fewer = "\n".join(CASES.split("\n")[:-4])
    run_data_load(spark, root, inputs(spark, cases=fewer), after_step=look)
    assert set(seen) == {(8, 2)}
    assert (reader.table("cases").count(), Warehouse(spark, root).table("cases").count()) == (8, 4)


def test_create_schema_starts_afresh(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    given = inputs(spark, county_geo=COUNTY_GEO + "\n19,19141,O'Brien", cases=CASES + "\n19,19141,2020-02-30,3,c")
    run_data_load(spark, root, given)
    w = Warehouse(spark, root)
    w.create_schema()
    rows = schema.describe(w, schema.staged_views(given)).collect()
    counts = {r["object_name"]: r["row_count"] for r in rows}
    assert counts == dict.fromkeys(("regions", "divisions", "states", "counties", "bridge", "census", "cases", "deaths"), 0) | {
        "staged_state_geography": 4, "staged_county_geography": 5, "staged_population": 4, "staged_records": 24,
    }
    assert [tuple(r)[1:5] for r in rows if r["object_name"] == "census"] == [
        (1, "statefips", 2, False), (2, "countyfips", 5, False), (3, "pop2010", None, False), (4, "pop2019", None, False),
        (5, "annual_avg_all_deaths", None, True),
    ]
    assert {r["column_name"]: r["max_chars"] for r in rows if r["object_name"] == "staged_records"} == {
        "statefips": 2, "countyfips": 5, "reportdate": None, "quantity": None, "type": 1}
    assert spark.table("staged_records").count() == 24
    assert Warehouse(spark, root).error_log().count() == 1
