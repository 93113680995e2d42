"""Connected components of a link table, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm.copies import attach_groups
from placetally.llm.scratch import written


def with_least(links: DataFrame, count: int) -> DataFrame:
    """Add to ``links`` (a, b), about ``count`` of them, the smallest ``b`` of
    their ``a`` as ``least``. Nodes with very many links are not gathered."""
    return attach_groups(links, links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("copies")), "a", count)


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it reaches.

    Returns node, component. Every round links all neighbours of a node to
    their smallest one, first the larger neighbours, then the smaller ones;
    the table never grows, and long chains shorten by a power each round.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before, state = None, (edges.count(), None)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = F.least("a", "least")
        larger = with_least(both, 2 * state[0]).filter("b > a").select(F.col("b").alias("a"), low.alias("b"))
        smaller = with_least(written(larger.distinct(), "links"), state[0]).withColumnRenamed("least", "low")
        edges = written(
            smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a <> b").distinct(), "links"
        )
        before, state = state, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
