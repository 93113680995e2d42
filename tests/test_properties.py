"""Properties: a running sum undoes the differencing, and staged lines are
split into accepted and rejected without loss or overlap."""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placetally.operators.series import daily_rows
from placetally.schemas import DAILY
from placetally.sources.staged import classify_lines

START = dt.date(2020, 3, 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-1000, max_value=10**9), min_size=1, max_size=12), min_size=1,
                max_size=5))
def test_running_sum_undoes_differencing(spark, series):
    width = max(len(s) for s in series)
    rows = [(i, *(s + [s[-1]] * (width - len(s)))) for i, s in enumerate(series)]
    cols = [f"d{j}" for j in range(width)]
    df = spark.createDataFrame(rows, ", ".join(["rid int"] + [f"{c} bigint" for c in cols]))
    dates = [START + dt.timedelta(days=j) for j in range(width)]
    out = daily_rows(df, [F.col("rid")], cols, dates).collect()
    for rid, original in enumerate(rows):
        daily = [r.quantity for r in sorted((r for r in out if r.rid == rid), key=lambda r: r.reportdate)]
        assert list(itertools.accumulate(daily)) == list(original[1:])


FIELD = st.one_of(
    st.sampled_from(["19", "19141", "2020-02-01", "2020-02-30", "3", "-2", "3.5", "many", "c", "d", "x", "", " 1",
                     '"19"', '"a""b"', "190", "123456"]),
    st.text(alphabet="0123456789-., ", max_size=6),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=0, max_size=7).map(",".join), min_size=1, max_size=30))
def test_every_line_accepted_or_rejected_once(spark, lines):
    # Made-up staged lines, mostly malformed on purpose.
    rows = [("f.csv", 1, "statefips,countyfips,reportdate,quantity,type")]
    rows += [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, raw_line string")
    classified = classify_lines(df, DAILY).collect()
    assert sorted(r.line_no for r in classified) == list(range(2, len(lines) + 2))
    for r in classified:
        if r.reason is None:
            assert r.statefips is None or len(r.statefips) <= 2
            assert r.countyfips is None or len(r.countyfips) <= 5
            assert r.type is None or len(r.type) <= 1
        else:
            assert r.reason in DAILY.reasons()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["19141", "22001"]), st.sampled_from(["c", "d"]),
                          st.integers(min_value=0, max_value=40)), min_size=1, max_size=40))
def test_late_records_match_brute_force(spark, records):
    import placetally.plans.staged as staged_plan

    # Made-up accepted records of one file; blocks of 3 lines force prefixes across blocks.
    rows = [("f.csv", i + 2, "19" if c == "19141" else "22", c, START + dt.timedelta(days=d), 1, t)
            for i, (c, t, d) in enumerate(records)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, statefips string, countyfips string, "
                                     "reportdate date, quantity bigint, type string")
    counties = spark.createDataFrame([("19", "19141"), ("22", "22001")], "statefips string, countyfips string")
    saved = staged_plan.LATE_BLOCK_LINES
    staged_plan.LATE_BLOCK_LINES = 3
    try:
        got = sorted((r.line_no, r.lag_days) for r in staged_plan.late_staged_records(df, counties).collect())
    finally:
        staged_plan.LATE_BLOCK_LINES = saved
    want = []
    for i, (_, line, _, county, date, _, kind) in enumerate(rows):
        before = [r[4] for r in rows[:i] if r[3] == county and r[6] == kind]
        if before and max(before) > date:
            want.append((line, (max(before) - date).days))
    assert got == sorted(want)
