"""Counties grouped by the course of their epidemics, whatever their size.

A county's profile is the share of its cases in each month. Profiles are grouped
by k-means; a group's centre is the mean profile of its counties.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.plans.facts import KEYS

GROUPS = 8
#: Starts tried until no group is empty; nearly always the first one does.
MOST_STARTS = 20
CLUSTERS = "statefips string, countyfips string, cluster int, distance double"


def monthly_profiles(days: DataFrame) -> DataFrame:
    """``statefips, countyfips, profile``: the share of a county's cases in each
    month of ``days``, in order. Only counties with a positive number of cases."""
    month = F.trunc("reportdate", "month")
    months = [row[0] for row in days.select(month.alias("month")).distinct().sort("month").collect()]
    wide = days.groupBy(*KEYS).agg(
        F.sum("cases").alias("whole"), F.array(*(F.coalesce(F.sum(F.when(month == F.lit(m), F.col("cases"))), F.lit(0)) for m in months)).alias("cases")
    )
    return wide.filter("whole > 0").select(*KEYS, F.transform("cases", lambda cases: cases / F.col("whole")).alias("profile"))


def _squared_distance(one: Column, other: Column) -> Column:
    squares = F.zip_with(one, other, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda done, square: done + square)


def _grouped(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the number, from 1, of the nearest centre as ``cluster``."""
    distances = [
        F.struct(_squared_distance(F.col("profile"), F.array(*map(F.lit, centre))), F.lit(k))
        for k, centre in enumerate(centres, start=1)
    ]
    return profiles.withColumn("cluster", F.array_min(F.array(*distances))["col2"])


def _means(grouped: DataFrame) -> DataFrame:
    """The mean profile of each group: ``cluster, centre``."""
    months = grouped.select("cluster", F.posexplode("profile").alias("month", "share")).groupBy("cluster", "month").agg(F.avg("share").alias("share"))
    return months.groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(F.struct("month", "share"))), lambda m: m["share"]).alias("centre"))


def cluster_county_curves(profiles: DataFrame) -> DataFrame:
    """Each county's group and the distance from its profile to the group's
    centre. There are ``GROUPS`` groups, or one per distinct profile if these
    are fewer. ``profiles`` is read several times: pass a written table.
    """
    distinct = profiles.groupBy("profile").agg(F.count("*").cast("double").alias("counties"))
    few = [row["profile"] for row in distinct.select("profile").limit(GROUPS + 1).collect()]
    if not few:
        return profiles.sparkSession.createDataFrame([], CLUSTERS)
    if len(few) <= GROUPS:
        grouped = _grouped(profiles, few)
    else:
        points = distinct.select(array_to_vector("profile").alias("features"), "counties")
        for start in range(MOST_STARTS):
            means = KMeans(k=GROUPS, initMode="random", seed=start, maxIter=200, tol=1e-7, weightCol="counties").fit(points)
            grouped = _grouped(profiles, [[float(x) for x in centre] for centre in means.clusterCenters()])
            if grouped.select("cluster").distinct().count() == GROUPS:
                break
        else:
            raise RuntimeError(f"no {GROUPS} groups found in {MOST_STARTS} starts")
    return grouped.join(F.broadcast(_means(grouped)), "cluster").select(
        *KEYS, "cluster", F.sqrt(_squared_distance(F.col("profile"), F.col("centre"))).alias("distance")
    )
