"""Near-duplicate vectors by cosine, compared within the cells of a clustering.

Spherical k-means divides the sphere into about as many cells as a cell holds
vectors. Every vector lives in the cell of its nearest centre and visits each
other cell whose border is near enough for a duplicate to lie beyond it. Within
a cell, blocks of vectors are multiplied with each other; only link counts and
the links that connect a group leave a task, never all pairs.

Two linked vectors are at most ``d`` apart, so one of them is within ``d / 2``
of the border between their cells. ``REACH`` is the share of that distance up
to which vectors visit. With 1 no link can be missed; with one half, one is
missed only if both vectors are that far from the border, and so the line
between them points within 60 degrees straight across it. That hardly happens
in many dimensions, and saves most visits.

Equal vectors are compared once. The centres are fitted on a sample of at most
``SAMPLE`` vectors per cell; every vector is compared.

Defined results: a vector that is null, empty or zero, or has a null or
non-finite component, links with nothing; vectors of unequal length are filled
up with zeros; rows without an id are never linked; rows that share an id have
all their links together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placetally.llm.components import components
from placetally.llm.copies import attach_groups
from placetally.llm.scratch import written

#: Cosine from which vectors link, unless the caller says otherwise.
SIMILAR = 0.9
REACH = 0.5
#: Vectors per cell that centres are fitted on, and rounds of the fit.
SAMPLE, ROUNDS = 40, 8
#: Vectors of a cell that are compared with as many others at a time.
BLOCK = 2000




def unit_vectors(column: pd.Series, kind: str, size: int) -> np.ndarray:
    """Vectors given as bytes, as rows of length 1."""
    rows = np.zeros((len(column), size))
    for row, data in zip(rows, column, strict=True):
        numbers = np.frombuffer(data, kind)
        row[:len(numbers)] = numbers
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pack(rows: DataFrame, vector: str, kind: str) -> DataFrame:
    """vec_id, the vector as bytes with its digest (null if it cannot link) and its length."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for numbers in batch["vector"]:
                numbers = np.empty(0) if numbers is None else np.asarray(numbers, kind)  # null components become nan
                data = numbers.tobytes() if np.isfinite(numbers).all() and numbers.any() else None
                found.append((data and xxhash.xxh3_128_digest(data), data, len(numbers)))
            yield pd.DataFrame(found, columns=["digest", "data", "size"]).assign(vec_id=batch["vec_id"].astype("Int64").to_numpy())

    named = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col(vector).alias("vector"))
    return named.mapInPandas(convert, "vec_id bigint, digest binary, data binary, size int")


def fit_centres(nodes: DataFrame, count: int, kind: str, size: int) -> np.ndarray:
    """Centres of about as many cells as a cell has vectors, one per row."""
    cells = math.isqrt(count)
    if cells < 2:
        return np.eye(1, size)
    share = min(1.0, SAMPLE * cells / count)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"numbers": list(unit_vectors(batch["data"], kind, size))})

    sample = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(2**20)) < int(2**20 * share) + 1).select("data")
    features = written(sample.mapInPandas(unpack, "numbers array<double>"), "vector-sample").select(array_to_vector("numbers").alias("features"))
    fit = KMeans(k=cells, maxIter=ROUNDS, distanceMeasure="cosine", seed=1).fit(features)
    centres = np.array(fit.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def visits(vectors: np.ndarray, centres: np.ndarray, within: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of every vector, and which other cells' borders are within reach."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reached = near.max(axis=1, keepdims=True) - near <= within * apart[home] + 1e-12
    reached[np.arange(len(home)), home] = False
    return home, reached


def assign(nodes: DataFrame, centres: np.ndarray, kind: str, similar: float) -> DataFrame:
    """A row per vector and cell that it lives in or visits.

    ``home`` is where it lives; there, ``visited`` lists the other cells.
    """
    within, lot = REACH * math.sqrt(2 - 2 * similar) / 2, max(1, 2_000_000 // len(centres))

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), lot):
                some = batch.iloc[start:start + lot]
                home, reached = visits(unit_vectors(some["data"], kind, centres.shape[1]), centres, within)
                own = some.assign(cell=home, home=home, visited=[np.flatnonzero(r) for r in reached])
                row, cell = np.nonzero(reached)
                yield pd.concat([own, some.iloc[row].assign(cell=cell, home=home[row], visited=None)])

    return nodes.select("node", "copies", "data").mapInPandas(
        convert, "node bigint, copies bigint, data binary, cell int, home int, visited array<int>"
    )


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of links that connect all that the matrix connects."""
    rows, columns, found = linked.any(axis=1), linked.any(axis=0), []
    while rows.any():
        row = np.array([rows.argmax()])
        rows[row] = False
        while len(row):
            column = np.flatnonzero(linked[row].any(axis=0) & columns)
            columns[column] = False
            found.append((row[linked[np.ix_(row, column)].argmax(axis=0)], column))
            row = np.flatnonzero(linked[:, column].any(axis=1) & rows)
            rows[row] = False
            found.append((row, column[linked[np.ix_(row, column)].argmax(axis=1)] if len(row) else row))
    return tuple(np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*found, strict=True) if found else ((), ())))


def links_between(some: pd.DataFrame, others: pd.DataFrame, kind: str, size: int, similar: float) -> pd.DataFrame:
    """Links of vectors that live in a cell with others there: node, links, other.

    A pair that meets in both its cells counts in the first.
    """
    linked = unit_vectors(some["data"], kind, size) @ unit_vectors(others["data"], kind, size).T >= similar
    node, other = some["node"].to_numpy(), others["node"].to_numpy()
    linked &= node[:, None] != other
    cell, home = int(some["home"].iloc[0]), others["home"].to_numpy()
    for away in np.unique(home[linked.any(axis=0) & (home < cell)]):
        meets_there = np.fromiter((away in cells for cells in some["visited"]), bool, len(some))
        linked[np.ix_(meets_there, home == away)] = False
    visitors = home != cell
    row, column = spanning_links(linked)
    return pd.DataFrame({
        "node": np.concatenate([node, other[visitors], node[row]]),
        "links": np.concatenate([linked @ others["copies"].to_numpy(), some["copies"].to_numpy() @ linked[:, visitors], 0 * row]),
        "other": pd.array([*[None] * (len(node) + visitors.sum()), *other[column]], "Int64"),
    }).query("links > 0 or other.notna()")


def compare_cells(assigned: DataFrame, kind: str, size: int, similar: float) -> DataFrame:
    """Compare all vectors that live in a cell with all that are there, block by block."""
    lives = F.col("home") == F.col("cell")
    blocks = assigned.groupBy("cell").agg(
        F.ceil(F.count_if(lives) / BLOCK).cast("int").alias("rows"), F.ceil(F.count("*") / BLOCK).cast("int").alias("columns")
    )
    placed = assigned.join(blocks, "cell").filter("rows > 0")

    def dealt(side: str, own: str, across: str) -> DataFrame:
        """Every vector in its block, once for each block that it is compared with."""
        number = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(across) - 1))
        return placed.select("*", F.lit(side).alias("side"), number.alias(own[:-1]), every.alias(across[:-1])).drop("rows", "columns")

    met = dealt("some", "rows", "columns").filter(lives).unionByName(dealt("others", "columns", "rows").withColumn("visited", F.lit(None)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        some, others = (group[group["side"] == side] for side in ("some", "others"))
        if not len(some) or not len(others):
            return pd.DataFrame({"node": [], "links": [], "other": []})
        return links_between(some, others, kind, size, similar)

    return met.groupBy("cell", "row", "column").applyInPandas(compare, "node bigint, links bigint, other bigint")


def near_duplicates(rows: DataFrame, vector: str = "embedding", similar: float = SIMILAR) -> DataFrame:
    """Per row of ``rows`` (vec_id and a vector): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with a cosine of at least ``similar``,
    ``component_id`` is the smallest id that links lead to; its vector is kept.
    """
    kind = "<f4" if rows.schema[vector].dataType.elementType == T.FloatType() else "<f8"
    packed = written(pack(rows, vector, kind), "vectors")
    able = packed.filter("digest IS NOT NULL AND vec_id IS NOT NULL")
    nodes = written(able.groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("data").alias("data")), "distinct-vectors")
    count, size = nodes.count(), packed.agg(F.max("size")).first()[0] or 1
    centres = fit_centres(nodes, count, kind, size)
    assigned = written(assign(nodes, centres, kind, similar), "vector-cells")
    links = written(compare_cells(assigned, kind, size, similar), "vector-links")
    groups = components(links.filter("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = (
        nodes.select("digest", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select("digest", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    )
    result = attach_groups(able.select("vec_id", "digest"), found, "digest", able.count()).select("vec_id", "n_links", "component_id").unionByName(
        packed.filter("digest IS NULL OR vec_id IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
