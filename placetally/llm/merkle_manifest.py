"""A Merkle manifest of a dataset: one digest that vouches for every row.

Every row is a leaf, the digest of its fields. The leaves of a part, in order,
form a tree: consecutive runs of ``FANOUT`` digests are hashed together until
one is left, the part's subroot. The subroots form a tree of their own, whose
last digest is the root. A row's proof holds the siblings on its way to the
root; folding leaf and proof gives the root again only if the row is unchanged.

Parents are built by slot: conditional aggregates spread the children of each
parent into ``FANOUT`` columns. Concatenated, these are hashed; without the
child's own column they are its siblings. No task ever sees more than one run
of a tree, and places are counted over range partitions, so one part may hold
any share of the rows.

Digests are SHA-256 as lower-case hex text, and are hashed as such.

Defined results: null fields are written ``-``; rows of a null part come
first, and so do null ids in a part; equal rows have leaves of their own; an
empty table has no root and no proofs; columns of the input named like a column
that is added are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.llm.scratch import written

#: Children of a parent.
FANOUT = 16
_SLOTS = [f"slot_{k}" for k in range(FANOUT)]
_PROOF = "array<struct<before:string,after:string>>"
ADDED = ("subroot", "root", "proof")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a row's fields, each after its length in bytes."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)))


def number_within_trees(nodes: DataFrame) -> DataFrame:
    """Add ``place``, counted from 0 in every ``tree`` by ``at``, and the tree's ``size``.

    Nodes are sorted over range partitions; a node's place is its position in
    its partition plus the nodes of its tree in earlier ones.
    """
    ordered = written(nodes, "leaves").repartitionByRange("tree", "at", "digest").sortWithinPartitions("tree", "at", "digest")
    # The upper bits of this number are the partition, the lower ones count its rows.
    numbered = written(ordered.withColumn("number", F.monotonically_increasing_id()), "ordered-leaves")
    partition = F.shiftright("number", 33)
    runs = numbered.groupBy(F.col("tree").alias("run_tree"), partition.alias("run")).agg(F.min("number").alias("first"), F.count("*").alias("nodes"))
    whole = Window.partitionBy("run_tree")
    runs = runs.select(
        "run_tree", "run", "first", F.sum("nodes").over(whole).alias("size"),
        (F.sum("nodes").over(whole.orderBy("run")) - F.col("nodes")).alias("earlier"),
    )
    same = F.col("tree").eqNullSafe(F.col("run_tree")) & (partition == F.col("run"))
    return numbered.join(runs, same).select(*nodes.columns, (F.col("earlier") + F.col("number") - F.col("first")).alias("place"), "size")


def grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of parents above ``leaves`` (tree, place, size, digest),
    lowest first, and the last digest of every tree (tree, digest).

    A parent has a tree, place and size as well, and its children in ``slots``.
    """
    nodes, levels = leaves.select("tree", "place", "size", "digest"), []
    tops = nodes.filter("size = 1")
    while True:
        slot = F.col("place") % FANOUT
        spread = nodes.filter("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.max("size") / FANOUT).alias("size"), *(F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(_SLOTS))
        )
        parents = written(spread.select("tree", "place", "size", digest(F.concat(*(F.coalesce(s, F.lit("")) for s in _SLOTS))).alias("digest"),
                                        F.struct(*_SLOTS).alias("slots")), "manifest-level")
        if parents.isEmpty():
            return levels, tops.select("tree", "digest")
        levels.append(parents)
        nodes = parents.drop("slots")
        tops = tops.unionByName(nodes.filter("size = 1"))


def prove(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add the proof of ``nodes`` (tree, place, size, ...) within their trees,
    going on with the tree's own columns in ``tops`` (tree, subroot, proof)."""
    of_tree = tops.select(F.col("tree").alias("top_tree"), "subroot", "proof")
    last = nodes.filter("size = 1").join(of_tree, F.col("tree").eqNullSafe(F.col("top_tree"))).drop("top_tree")
    if not levels:
        return last
    parents = prove(levels[0], levels[1:], tops).select(
        F.col("tree").alias("parent_tree"), F.col("place").alias("parent_place"), F.col("slots").alias("run"), "subroot", F.col("proof").alias("above")
    )
    own = F.col("place") % FANOUT
    others = F.struct(
        F.concat_ws("", *(F.when(own > k, F.col(f"run.{name}")) for k, name in enumerate(_SLOTS))).alias("before"),
        F.concat_ws("", *(F.when(own < k, F.col(f"run.{name}")) for k, name in enumerate(_SLOTS))).alias("after"),
    )
    same = F.col("tree").eqNullSafe(F.col("parent_tree")) & (F.floor(F.col("place") / FANOUT) == F.col("parent_place"))
    return nodes.filter("size > 1").join(parents, same).select(
        *nodes.columns, "subroot", F.concat(F.array(others), F.col("above")).alias("proof")
    ).unionByName(last)


def manifest(rows: DataFrame, part: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``.

    ``leaf`` names the column with their digests, ``part`` the one that tells
    which tree they belong to, ``order`` their order in it.
    """
    name = "`{}`".format
    nodes = rows.select(F.col(name(part)).alias("tree"), F.col(name(order)).alias("at"), F.col(name(leaf)).alias("digest"), F.struct("*").alias("row"))
    leaves = written(number_within_trees(nodes), "numbered-leaves")
    levels, subroots = grow(leaves)
    # One tree of all subroots.
    crown = written(number_within_trees(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), "digest")), "subroots")
    upper, last = grow(crown)
    top = last.first()
    none = last.select("tree", F.col("digest").alias("subroot"), F.array().cast(_PROOF).alias("proof"))
    tops = written(prove(crown, upper, none).select(F.col("at").alias("tree"), F.col("digest").alias("subroot"), "proof"), "subroot-proofs")
    kept = [F.col(f"row.{name(c)}") for c in rows.columns if c not in ADDED]
    return prove(leaves, levels, tops).select(*kept, "subroot", F.lit(top and top["digest"]).cast("string").alias("root"), "proof")


def siblings(proof: Column) -> Column:
    """All siblings of a proof in one text, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, level: digest(F.concat(level["before"], own, level["after"])))
