"""The manifest against trees built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from placetally.llm.merkle_manifest import fold, leaf, manifest, siblings

SCHEMA = "doc_id long, source string, leaf string, place long, root string"


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The last digest and the siblings of every leaf, from the leaf up."""
    beside, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(start, min(start + 16, len(nodes))) for start in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    beside[i] += "".join(nodes[other] for other in run if other != k)
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [hashed("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


def test_leaf_tells_fields_apart(spark):
    rows = spark.createDataFrame([(12, "aé", None), (None, "", "-")], "a long, b string, c string").select(leaf(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [row[0] for row in rows] == [hashed("2:123:aé-"), hashed("-0:1:-")]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 17, "é": 300, "b": 16, "": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_plain_trees(spark, sizes):
    rng, rows, parts = random.Random(1), [], {}
    for part, size in sizes.items():
        ids = sorted(rng.sample(range(-500, 5000), size))
        rows += [(i, part, hashed(f"{part} {i}"), 7, "clash") for i in ids]
        parts[part] = tree([hashed(f"{part} {i}") for i in ids])
    order = sorted(parts, key=lambda part: (part is not None, (part or "").encode()))
    root, crown = tree([parts[part][0] for part in order])
    expected = {}
    for part, above in zip(order, crown, strict=True):
        own = sorted(row[:3] for row in rows if row[1] == part)
        expected |= {row: (parts[part][0], root, beside + above) for row, beside in zip(own, parts[part][1], strict=True)}
    rng.shuffle(rows)
    result = manifest(spark.createDataFrame(rows, SCHEMA), "source", "doc_id", "leaf")
    assert result.columns == ["doc_id", "source", "leaf", "place", "subroot", "root", "proof"]
    found = result.select("*", siblings(F.col("proof")).alias("beside"), fold(F.col("leaf"), F.col("proof")).alias("folded"),
                          fold(F.sha2("leaf", 256), F.col("proof")).alias("forged")).collect()
    assert {tuple(row[:3]): (row["subroot"], row["root"], row["beside"]) for row in found} == expected
    assert all(row["folded"] == root != row["forged"] and row["place"] == 7 for row in found)


def test_equal_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(None, None, "x", 0, "")] * 20, SCHEMA)
    found = manifest(rows, "source", "doc_id", "leaf").select("root", fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == 20 and {row["root"] for row in found} == {row["folded"] for row in found}
    assert manifest(rows.limit(0), "source", "doc_id", "leaf").count() == 0
