"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from placetally.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<{}>, node string"


def brute_force(rows, similar=0.9):
    able = [(i, v) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    size = max(len(v) for _, v in able)
    matrix = np.array([[*v, *[0.0] * (size - len(v))] for _, v in able])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= similar
    np.fill_diagonal(linked, False)
    group = np.array([i for i, _ in able])
    while True:
        lower = np.minimum(group, np.where(linked, group, group.max()).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    found = {i: (0, i) for i, _, _ in rows}
    return found | {i: (int(n), int(g)) for (i, _), n, g in zip(able, linked.sum(axis=1), group, strict=True)}


@pytest.mark.parametrize(("kind", "size", "block"), [("float", 64, 2000), ("double", 8, 50)])
def test_links_equal_brute_force(spark, monkeypatch, kind, size, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    if size == 8:  # few dimensions: only the full distance is certain
        monkeypatch.setattr(vector_dedup, "REACH", 1.0)
    rng = np.random.default_rng(1)
    rows = []
    for family in range(150):
        base = rng.normal(size=size)
        copies = 150 if family == 0 else rng.integers(1, 5)
        rows += [base + rng.normal(size=size) * rng.choice([0, 0.1, 0.3, 0.5]) for _ in range(copies)]
    rows = [(int(i), np.float32(row).astype(float).tolist(), "clash") for i, row in zip(rng.permutation(len(rows)), rows, strict=True)]
    odd = [None, [], [0.0] * size, [None, 1.0], [float("nan"), 1.0], [float("inf")], [1.0], [3.0, 0.5], [1e30] * size]
    rows += [(10_000 + k, vector, None) for k, vector in enumerate(odd)]
    result = vector_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA.format(kind))).collect()
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in result} == brute_force(rows)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in result)


def test_spanning_links_connect_what_is_linked():
    rng = np.random.default_rng(2)
    for _ in range(200):
        linked = rng.random((rng.integers(1, 9), rng.integers(1, 9))) < rng.choice([0.1, 0.3, 0.9])
        few = np.zeros_like(linked)
        few[vector_dedup.spanning_links(linked)] = True
        assert not (few & ~linked).any() and few.sum() < sum(linked.shape)

        def reach(links):
            both = np.block([[np.eye(len(links)), links], [links.T, np.eye(links.shape[1])]])
            return np.linalg.matrix_power(both, sum(links.shape)) > 0

        assert (reach(few) == reach(linked)).all()


def test_empty_and_repeated_rows(spark):
    assert vector_dedup.near_duplicates(spark.createDataFrame([], SCHEMA.format("float"))).count() == 0
    rows = [(None, [1.0, 0.0], ""), (5, [1.0, 0.0], ""), (5, [1.0, 0.0], ""), (3, [2.0, 0.0], "")]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA.format("double"))).collect()
    assert sorted((row["vec_id"] or 0, row["component_id"] or 0, row["kept"]) for row in found) == [(0, 0, True), (3, 3, True), (5, 3, False), (5, 3, False)]
