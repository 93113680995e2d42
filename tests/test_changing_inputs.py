"""What happens when inputs change, files are missing or a merge breaks a rule."""

from __future__ import annotations

import datetime as dt

import pytest

from placetally.jobs import feeds
from placetally.plans.warehouse import StagedInputs, Warehouse, run_step
from placetally.sources import store

DAY = dt.date(2024, 1, 1)
SOURCE = "table_name string, statefips string, countyfips string, reportdate date, quantity long"


def test_new_feed_dates_appear_in_the_same_session(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/cases_feed.parquet")
    folder = str(tmp_path)
    feed.select(feed.columns[:14]).toPandas().to_parquet(f"{folder}/cases_feed.parquet")
    before = feeds.build_daily_counts(spark, folder).count()
    feed.select(feed.columns[:24]).toPandas().to_parquet(f"{folder}/cases_feed.parquet")
    assert feeds.build_daily_counts(spark, folder).count() > before


def test_missing_staged_file_empties_its_table(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path))
    w.create_schema()
    w.publish("regions", spark.createDataFrame([(1, "West")], w.table("regions").select(w.table("regions").columns[:2]).schema))
    assert w.rows("regions") == 1
    outcome = run_step(w, StagedInputs(None, None, None, None, None), "run", 1)
    assert outcome["status"] == "failed" and w.rows("regions") == 0
    assert w.error_log().count() == 1


def test_half_written_error_is_logged_again(spark, tmp_path):
    w = Warehouse(spark, str(tmp_path))
    (tmp_path / "error_log" / "run_id=r" / "step_no=1").mkdir(parents=True)
    assert w.error_log().count() == 0
    w.log_error("r", 1, "load_regions", "X", "stopped")
    w.log_error("r", 1, "load_regions", "X", "stopped")
    assert w.error_log().count() == 1


def test_text_file_is_replaced_whole(spark, tmp_path):
    for text in ("one", "two"):
        store.write_text(spark, f"{tmp_path}/manifest", text)
        assert store.read_text(spark, f"{tmp_path}/manifest") == text
