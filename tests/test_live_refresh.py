"""The stored warehouse that follows the feeds from one publication to the next."""

from __future__ import annotations

from placetally import schemas, session
from placetally.jobs.refresh import live_facts, live_warehouse_root, refresh_live_warehouse
from placetally.plans import facts as facts_sql
from placetally.plans.warehouse import Warehouse
from tests.sqlcheck import assert_same, duck


def test_second_refresh_replaces_the_first(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "lasting_root", lambda spark: str(tmp_path))
    counts = {row["table_name"]: row for row in refresh_live_warehouse(spark, small).collect()}
    assert list(counts) == [spec.name for spec in schemas.WAREHOUSE_TABLES]
    w = Warehouse(spark, live_warehouse_root(spark, small))
    for name, row in counts.items():
        assert row["rows_after"] == row["rows_before"] + row["added"] - row["removed"] == w.table(name).count()
    assert counts["cases"]["added"] > 0 and counts["cases"]["changed"] > 0 and counts["states"]["changed"] == 0
    # Nothing of the earlier publication is left.
    assert_same(live_facts(spark, small), duck(small), facts_sql.COUNTY_DAILY_FACTS_FROM_FEEDS_SQL)
