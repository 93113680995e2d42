"""Physical plans: the shapes the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from placetally.jobs import context
from placetally.llm.copies import attach_groups
from placetally.plans import facts
from placetally.plans.feeds import daily_counts, feed_daily_facts, ingest_feeds
from placetally.sources.tables import read_table


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feed_differencing_is_one_projection(spark, small):
    plan = physical(daily_counts(spark, read_table(spark, small, "cases_feed"), "cases"))
    assert "Exchange" not in plan
    assert not re.search(r"(Arrow|Batch)EvalPython", plan)
    assert "Generate inline" in plan


def test_facts_join_reads_buckets_without_exchange(spark, small):
    w = context.warehouse(spark, small)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(facts.county_daily_facts(w, None))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    join = plan.split("SortMergeJoin [statefips", 1)[1]
    fact_side = join.split("BroadcastExchange", 1)[0]
    assert fact_side.count("Bucketed: true") == 2
    assert "Exchange hashpartitioning" not in fact_side


def test_staged_scan_pushes_filters_and_prunes(spark, small):
    from placetally.plans.staged import scan_staged_daily

    plan = physical(scan_staged_daily(read_table(spark, small, "staged_daily")).select("quantity"))
    assert "ReadSchema: struct<line_no:bigint,raw_line:string>" in plan
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan


def test_days_of_feeds_are_not_sent_to_every_task(spark, tmp_path):
    feed = spark.sql("""SELECT '1001' AS county_fips, 'A County' AS county_name, 'AL' AS state, '1' AS state_fips,
                        1L AS d_3_1_20, 3L AS d_3_2_20""")
    feed.write.parquet(f"{tmp_path}/feed")
    feed = spark.read.parquet(f"{tmp_path}/feed")
    counties = spark.sql("SELECT '01' AS statefips, '01001' AS countyfips, 'A' AS countyname")
    states = spark.sql("SELECT '01' AS statefips, 'South' AS regionname, 'East' AS divisionname, 'AL' AS statecode")
    joined = feed_daily_facts(ingest_feeds(spark, feed, feed), counties, states)
    assert sorted((r["cases"], r["deaths"]) for r in joined.collect()) == [(1, 1), (2, 2)]
    lines = physical(joined).splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    days = [i for i, line in enumerate(lines) if "Generate inline" in line]
    assert days
    for i in days:
        above = [lines[k] for k in range(i) if depths[k] < min(depths[k + 1:i + 1])]
        assert not any("BroadcastExchange" in line for line in above)


def test_only_large_groups_are_sent_to_every_task(spark, tmp_path):
    spark.range(3000).selectExpr("id % 1500 AS a", "id AS b").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    groups = rows.groupBy("a").agg(F.count("*").alias("copies"))
    plan = physical(attach_groups(rows, groups, "a", 3000))
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("SortMergeJoin") == 1
