"""Joining rows with what was found out about each group of equal rows.

Tables that grow with the input are joined by a merge here and in the modules
that use this one. Spark would send a side to every task by the size of its
files, but long lists of ids take many times that size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm.scratch import written

#: A group with more than one in this many of all rows is joined by broadcast;
#: there are fewer than this many of them, however many rows there are.
COMMON = 1000
#: Ids up to which a list of them is sent to every task, at about 50 bytes each.
SENT_IDS = 500_000


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, count: int) -> DataFrame:
    """Join ``rows`` with their row of ``groups`` (key, copies, ...).

    ``groups`` has one row per key, with the number of its ``copies`` among the
    ``count`` rows. Large groups stay where they are instead of meeting in one task.
    """
    large = F.col("copies") > count / COMMON
    few = F.broadcast(groups.filter(large))
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(groups.filter(~large).hint("merge"), key))


def join_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is among ``ids`` (``how``: left_semi) or is
    not (left_anti). With few ids the rows stay where they are."""
    ids = written(ids, "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids.hint("merge"), "doc_id", how)
