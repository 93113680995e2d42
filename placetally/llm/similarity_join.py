"""Near-duplicate documents by the Jaccard similarity of word shingles.

Every document's shingle hashes are folded into a parity sketch: shingles fall
into blocks by hash, and each block keeps the XOR of its shingles. A shingle
that only one of two documents has changes one block, so the number of
differing blocks is a lower bound of their symmetric difference. Two documents
that are similar enough differ in at most d shingles; with d + 1 blocks at
least one is equal. Documents are therefore joined on equal blocks within
bands of similar size, and candidates are verified on their full shingle sets.

Every document also has a sketch of ``BITS`` parity bits. Its Hamming distance
is such a lower bound too, so pairs beyond the limit are dropped before any
shingle set is moved.

Documents with equal sets are one node from the start. Small groups of equal
blocks give candidate pairs. Members of large groups are compared by matrix
product in blocks of bounded size, first on their bit sketches, which leaves
families of near-copies, then these on their shingle sets. Both report only
enough links to connect what belongs together.

A block that is empty in both documents tells nothing. Sketches of up to
``SALTED`` blocks are repeated with another hash until none is empty; beyond,
the chance that only empty blocks are equal is below one in 10^8 per pair.

Defined results: null texts and texts without words have no shingles and link
with nothing; a text shorter than a shingle is one shingle; rows that share an
id count as one document with all their links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.llm.components import components
from placetally.llm.copies import attach_groups, join_ids
from placetally.llm.scratch import written
from placetally.llm.word_pool import give_back

#: Words in a shingle and similarity in percent, unless the caller says otherwise.
SHINGLE, SIMILAR = 5, 80
#: Groups of equal blocks up to this size give pairs; larger ones form families.
SMALL_GROUP = 6
#: Members of a family that are compared with as many others in one task.
FAMILY_BLOCK = 1000
SALTED = 16
#: Parity bits of a document's sketch.
BITS = 2048
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number


_HASHES = _WordHashes()


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(32)) * _MIX
    return numbers ^ numbers >> np.uint64(29)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A-Z as a-z."""
    found = text.encode("utf-8", "replace").lower().split() if text else []
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    count = max(1, len(found) - words + 1) if found else 0
    out = np.zeros(count, np.uint64)
    for k in range(min(words, len(found))):
        out = _mixed(out) + hashes[k:k + count]
    return np.unique(_mixed(out))


def _bands(similar: int, size: int) -> list[int]:
    """Upper ends of size bands: similar documents are in the same or adjacent ones."""
    ends = [1]
    while ends[-1] < size:
        ends.append(100 * (ends[-1] + 1) // similar)
    return ends


def sketch_keys(hashes: np.ndarray, similar: int) -> np.ndarray:
    """One key per block of a document's sketches in its own and the next band."""
    ends = _bands(similar, len(hashes))
    band = len(ends) - 1
    keys = [np.empty(0, np.uint64)]
    for at, end in ((band, ends[-1]), (band + 1, 100 * (ends[-1] + 1) // similar)):
        differ = (100 - similar) * 2 * end // (100 + similar)
        if not differ:  # only equal sets are similar
            continue
        blocks = differ + 1
        for salt in range(8):
            block = (_mixed(hashes + np.uint64(salt)) % np.uint64(blocks)).astype(np.int64)
            parity = np.zeros(blocks, np.uint64)
            np.bitwise_xor.at(parity, block, hashes)
            filled = np.flatnonzero(np.bincount(block, minlength=blocks))
            place = _mixed((np.uint64(at * 8 + salt) << np.uint64(40)) + filled.astype(np.uint64))
            keys.append(_mixed(parity[filled] ^ place))
            if len(filled) == blocks or blocks > SALTED:
                break
    return np.concatenate(keys)


def parity_bits(hashes: np.ndarray) -> bytes:
    """The sketch: which of ``BITS`` groups of hashes hold an odd number."""
    return np.packbits(np.bincount((_mixed(hashes) % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).tobytes()


def _may_link(distance: np.ndarray, size: np.ndarray, other: np.ndarray, similar: int) -> np.ndarray:
    """Whether sets of these sizes that differ in at least ``distance`` shingles can be similar."""
    return ((100 + similar) * distance <= (100 - similar) * (size + other)) & (100 * np.minimum(size, other) >= similar * np.maximum(size, other))


def _near(pairs: DataFrame, sketches: DataFrame, similar: int) -> DataFrame:
    """The candidate pairs whose sketches are near enough."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, BITS // 8) for c in ("one", "other"))
            distance = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
            yield batch.loc[_may_link(distance, batch["size"].to_numpy(), batch["other_size"].to_numpy(), similar), ["a", "b"]]

    first = sketches.select(F.col("node").alias("a"), F.col("bits").alias("one"), "size")
    second = sketches.select(F.col("node").alias("b"), F.col("bits").alias("other"), F.col("size").alias("other_size"))
    return pairs.join(first.hint("merge"), "a").join(second.hint("merge"), "b").mapInPandas(check, "a bigint, b bigint")


def _sets(rows: DataFrame, words: int) -> DataFrame:
    """doc_id and its shingle hashes, sorted, as bytes."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "hashes": [shingles(t, words).tobytes() for t in batch["text"]]})
            give_back()

    return rows.mapInPandas(convert, "node bigint, hashes binary")


def _similar(shared: np.ndarray, total: np.ndarray, similar: int) -> np.ndarray:
    """Whether sets with these intersections and summed sizes are similar."""
    return 100 * shared >= similar * (total - shared)


def _verify(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The candidate pairs whose sets are similar."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, other = ([np.frombuffer(h, np.uint64) for h in batch[c]] for c in ("one", "other"))
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)]
            total = [len(x) + len(y) for x, y in zip(one, other, strict=True)]
            yield batch.loc[_similar(np.array(shared, np.int64), np.array(total, np.int64), similar), ["a", "b"]]

    first = sets.select(F.col("node").alias("a"), F.col("hashes").alias("one"))
    second = sets.select(F.col("node").alias("b"), F.col("hashes").alias("other"))
    return pairs.join(first.hint("merge"), "a").join(second.hint("merge"), "b").select("a", "b", "one", "other").mapInPandas(check, "a bigint, b bigint")


def family_links(nodes: np.ndarray, sets: list[np.ndarray], similar: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among the members of a family."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.concatenate(sets)
    member = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    member, column = member[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    column = np.cumsum(np.append(0, column[1:] != column[:-1])) if len(column) else column
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        matrix = np.zeros((len(sets), 4096), np.float32)
        matrix[member[low:high], column[low:high] - start] = 1
        shared += matrix @ matrix.T
    return spanning_links(nodes, _similar(shared.astype(np.int64), sizes[:, None] + sizes[None, :], similar))


def sketch_links(nodes: np.ndarray, bits: list[bytes], sizes: np.ndarray, similar: int) -> list[tuple[int, int]]:
    """Links that connect all members whose sketches are near enough."""
    signs = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(-1, BITS // 8), axis=1).astype(np.float32) * 2 - 1
    distance = (BITS - signs @ signs.T) / 2
    return spanning_links(nodes, _may_link(distance, sizes[:, None], sizes[None, :], similar))


def spanning_links(nodes: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Few of the links that still connect all that a symmetric matrix links."""
    links, open_ = [], np.ones(len(nodes), bool)
    for start in range(len(nodes)):
        if open_[start]:
            queue, open_[start] = [start], False
            while queue:
                at = queue.pop()
                near = np.flatnonzero(linked[at] & open_)
                open_[near] = False
                links += [(int(nodes[at]), int(nodes[n])) for n in near]
                queue += near.tolist()
    return links


def _compare_families(members: DataFrame, details: DataFrame, links: Callable[[pd.DataFrame], list[tuple[int, int]]]) -> DataFrame:
    """Links within families (node, component), compared block against block.

    ``details`` has what ``links`` needs to know of each node.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("copies"), F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    dealt = attach_groups(members, sizes, "component", members.count()).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = dealt.select(
        "component", "node", F.col("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("across")
    ).select("component", "node", F.least("block", "across").alias("low"), F.greatest("block", "across").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links(group), columns=["a", "b"], dtype="int64")

    return met.join(details.hint("merge"), "node").groupBy("component", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest id that similar documents lead to.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingles(text, words)
                keys = sketch_keys(hashes, similar).view(np.int64)
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), keys, parity_bits(hashes)))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "keys", "bits"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"doc_id": "Int64"})
            del rows, out
            give_back()

    sketches = written(docs.mapInPandas(sketch, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, bits binary"), "sketches")
    nodes = written(
        sketches.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "nodes"
    )
    copies = attach_groups(sketches.filter("n_shingles > 0").select("doc_id", "digest"), nodes.filter("copies > 1"), "digest", sketches.count())
    first_of_each = nodes.select(F.col("node").alias("doc_id"), "digest").hint("merge")
    # Equal blocks: a node is kept where its key occurs at another node too.
    by_key = Window.partitionBy("key")
    keys = sketches.join(first_of_each, ["doc_id", "digest"], "left_semi").select(
        F.col("doc_id").alias("node"), F.explode("keys").alias("key")
    )
    ordered = by_key.orderBy("node")
    equal = written(
        keys.select("key", "node", F.first("node").over(ordered).alias("low"), F.lead("node").over(ordered).alias("next"))
        .filter("node <> low OR node <> next"), "equal-blocks",
    )
    grouped = attach_groups(equal, equal.groupBy("key").agg(F.count("*").alias("copies")), "key", equal.count())
    small = (
        grouped.filter(F.col("copies") <= SMALL_GROUP)
        .groupBy("key").agg(F.collect_set("node").alias("nodes"))
        .select(F.explode("nodes").alias("a"), "nodes").select("a", F.explode("nodes").alias("b")).filter("a < b").distinct()
    )
    large = grouped.filter(F.col("copies") > SMALL_GROUP).select(F.col("node").alias("a"), F.col("low").alias("b"))
    chained = written(components(large), "chained-groups")
    together = chained.select(F.col("node").alias("a"), F.col("component").alias("one"))
    other = chained.select(F.col("node").alias("b"), F.col("component").alias("other"))
    apart = small.join(together.hint("merge"), "a", "left").join(other.hint("merge"), "b", "left").filter("NOT one <=> other OR one IS NULL").select("a", "b")
    bits = sketches.join(first_of_each, ["doc_id", "digest"], "left_semi").select(
        F.col("doc_id").alias("node"), "bits", F.col("n_shingles").alias("size")
    ).dropDuplicates(["node"])
    pairs = written(_near(apart, bits, similar), "pairs")
    near = _compare_families(chained, bits, lambda group: sketch_links(group["node"].to_numpy(), group["bits"], group["size"].to_numpy(), similar))
    families = written(components(near), "families")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(families.select(F.col("node").alias("doc_id"))).distinct()
    sets = written(_sets(join_ids(docs, wanted, "left_semi"), words), "shingle-sets")
    within = _compare_families(families, sets, lambda group: family_links(
        group["node"].to_numpy(), [np.frombuffer(h, np.uint64) for h in group["hashes"]], similar
    ))
    links = _verify(pairs, sets, similar).unionByName(within).unionByName(
        copies.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    )
    found = components(links).select(F.col("node").alias("doc_id"), "component")
    return sketches.select("doc_id", "n_shingles").join(found.hint("merge"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document
    with the smallest id stays. Rows without an id stay."""
    found = near_duplicates(docs)
    others = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("doc_id")).distinct()
    return join_ids(docs, others, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
