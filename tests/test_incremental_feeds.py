"""A feed refreshed publication by publication equals a full build of the last."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placetally.plans.feeds import daily_counts
from placetally.plans.incremental import ROW_KEY, positional_row_key, refresh_feed
from placetally.sources.tables import read_table


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.select("statefips", "countyfips", "reportdate", "quantity", "type").collect())


@pytest.mark.parametrize("order", ["kept", "reversed"])
def test_feed_in_several_files(spark, small, order):
    feed = read_table(spark, small, "cases_feed").select(*read_table(spark, small, "cases_feed").columns[:34])
    place = F.monotonically_increasing_id()
    ordered = {name: feed.withColumn("place", place if name == "kept" else -place) for name in ("kept", "reversed")}
    folders = []
    for name, days in (("kept", 20), (order, 30)):
        folders.append(tempfile.mkdtemp(prefix="feed-") + "/published")
        some = ordered[name].repartitionByRange(3, "place").sortWithinPartitions("place").drop("place")
        some.select(*feed.columns[:4 + days]).write.parquet(folders[-1])
    state = tempfile.mkdtemp(prefix="feed-state-")
    for folder in folders:
        published = spark.read.parquet(folder)
        assert len(published.inputFiles()) == 3
        keyed = published.select(positional_row_key(published).alias(ROW_KEY), *published.columns)
        assert keyed.select(ROW_KEY).distinct().count() == keyed.count()
        assert rows(refresh_feed(spark, keyed, "cases", state)) == rows(daily_counts(spark, published, "cases"))
