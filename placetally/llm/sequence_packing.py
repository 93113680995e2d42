"""Packing documents into training sequences of a fixed length.

Documents are tokenised, closed with an end token and cut only where they are
longer than a sequence. A grouping genetic algorithm packs the pieces: a
candidate packing is a set of bins; crossover injects whole well-filled bins
of one parent into the other, removes the pieces that now appear twice, and
best-fits the displaced ones. Pieces are dealt by hash into districts of
bounded size. Each district evolves on several islands in parallel tasks;
between epochs every island receives the best packing of the others.

Defined results: a null or empty text is one piece with only the end token;
repeated rows are packed as often as they occur; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.scratch import written
from placetally.llm.word_pool import WordPool, give_back, lots

SEQUENCE = 4096
#: Pieces that are packed together.
DISTRICT = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 8, 4

#: Words that the tokenizer does not split further, so that its model alone can encode them.
_PLAIN = re.compile(r"[a-zß-öø-ÿÀ-ÖØ-Þ]+|[0-9]|[!-/:-@\[-`{-~]+")
#: The model reads UTF-8 bytes as characters: printable ones of Latin-1 stand for
#: themselves, the others for the characters from 256 on.
_BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
#: Marks other than the apostrophe, which can belong to the letters after it.
_MARK = r"[!-&(-/:-@\[-`{-~]"

#: Bytes of text that are split into words together (bounds memory).
TOGETHER = 1_000_000


def _pool(tokenizer: str) -> tuple[WordPool, str]:
    """Token ids per word, and a pattern of texts in which case or marks must
    stay as they are."""
    import tokenizers

    loaded = tokenizers.Tokenizer.from_str(tokenizer)
    model = loaded.model

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [
            [t.id for t in model.tokenize(word if word.isascii() else word.lower().encode().decode("latin-1").translate(_BYTES))]
            if _PLAIN.fullmatch(word) else None
            for word in words
        ]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for at in range(0, len(rest), 2000):
            some = rest[at:at + 2000]
            encoded = loaded.encode_batch_fast([words[k] for k in some], add_special_tokens=False)
            for k, e in zip(some, encoded, strict=True):
                found[k] = e.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    # Special tokens written out in a text, and capitals with an accent of their own.
    special = [re.escape(token.content) for token in loaded.get_added_tokens_decoder().values()]
    return WordPool(encode_words), "(?i:" + "|".join([*special, r"[a-z]\pM"]) + ")"


def _words(texts: pa.Array, fixed: str) -> pa.ListArray:
    """Words that can be encoded one by one.

    The tokenizer ignores case and splits between letters, digits and marks;
    doing so first leaves far fewer distinct words.
    """
    parted = pc.ascii_lower(texts)
    for pattern, spaced in (
        (f"([a-z])({_MARK})", r"\1 \2"), (f"({_MARK})([a-z])", r"\1 \2"), ("([0-9])", r" \1 "),
    ):
        parted = pc.replace_substring_regex(parted, pattern, spaced)
    parted = pc.if_else(pc.match_substring_regex(texts, fixed), texts, parted)
    return pc.split_pattern(pc.replace_substring(parted, "\n", " "), " ")


def token_pieces(text: Column, tokenizer: str, end: int) -> Column:
    """Token ids of a text column, followed by the id ``end``, in pieces of at
    most ``SEQUENCE`` ids, each written as little-endian 32-bit numbers.

    ``tokenizer`` is the content of a tokenizer file that splits text at white
    space, which it drops like case, and between letters, digits and marks.
    """

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pool, fixed = _pool(tokenizer)
        for texts in batches:
            found = []
            for some in lots(texts, TOGETHER):
                flat, counts = pool.ids(_words(some, fixed))
                ends = np.cumsum(counts)
                data = np.insert(flat, ends, end).astype("<u4", copy=False)
                ends += np.arange(1, len(ends) + 1)
                for first, last in zip((ends - counts - 1).tolist(), ends.tolist(), strict=True):
                    found.append([data[at:min(at + SEQUENCE, last)].tobytes() for at in range(first, last, SEQUENCE)])
            yield pa.array(found, pa.list_(pa.binary()))
            del found
        # Tokenizer and words go with the task; the worker may have other work next.
        del pool
        give_back()

    return pieces(text)


def cut(docs: DataFrame, tokenizer: str, end: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``SEQUENCE`` tokens: doc_id, piece, start, length, ids
    (little-endian 32-bit numbers)."""
    pieces = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(token_pieces(F.col(text), tokenizer, end)).alias("piece", "ids"))
    return pieces.select(
        "doc_id", "piece", (F.col("piece").cast("long") * SEQUENCE).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
    )


def best_fit(bins: list[list[int]], items: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Add items, longest first, each to the fullest bin that still holds it."""
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in items:
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            bins.append([item])
            insort(room, (capacity - lengths[item], len(bins) - 1))
        else:
            left, k = room.pop(at)
            bins[k].append(item)
            insort(room, (left - lengths[item], k))
    return bins


def _fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better; then the more unequally filled ones."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def _cross(a, b, lengths, capacity, rng) -> list[list[int]]:
    """Inject well-filled bins of ``a`` into ``b`` and refit what they displace."""
    full = sorted(a, key=lambda x: -sum(lengths[i] for i in x))[: max(1, len(a) * 3 // 4)]
    injected = [x for x in full if rng.random() < 0.6] or full[:1]
    taken = {i for x in injected for i in x}
    child, displaced = [list(x) for x in injected], []
    for x in b:
        if taken.isdisjoint(x):
            child.append(list(x))
        else:
            displaced += [i for i in x if i not in taken]
    return best_fit(child, sorted(displaced, key=lambda i: (-lengths[i], i)), lengths, capacity)


def evolve(lengths: list[int], arrivals: list[list[int]], seed: int, capacity: int = SEQUENCE) -> list[int]:
    """The bin of every item after some generations on one island.

    ``arrivals`` are packings (a bin number per item) from other islands.
    """
    rng = random.Random(seed)
    least = math.ceil(sum(lengths) / capacity)
    population = []
    for packing in arrivals:
        bins: dict[int, list[int]] = {}
        for item, k in enumerate(packing):
            bins.setdefault(k, []).append(item)
        population.append(list(bins.values()))
    while len(population) < POPULATION:
        blur = 0.25 * rng.random() * (len(population) > len(arrivals) or seed > 0)
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 - blur * rng.random()))
        population.append(best_fit([], order, lengths, capacity))
        if len(population[-1]) == least:
            break
    population.sort(key=lambda x: _fitness(x, lengths))
    for _ in range(GENERATIONS):
        if len(population[0]) == least or len(population) < 2:
            break
        a, b = rng.sample(population, 2)
        population.append(_cross(a, b, lengths, capacity, rng))
        population.sort(key=lambda x: _fitness(x, lengths))
        population.pop()
    number = [0] * len(lengths)
    for k, items in enumerate(population[0]):
        for item in items:
            number[item] = k
    return number


def pack(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Lengths are 1 to ``SEQUENCE``; the other columns stay as they are.
    """
    pieces = written(pieces, "pieces")
    row = F.struct(*(F.col(f"`{c}`") for c in pieces.columns))
    districts = max(1, math.ceil(pieces.count() / DISTRICT))
    grouped = written(
        pieces.select(F.pmod(F.xxhash64(row), F.lit(districts)).alias("district"), row.alias("row"))
        .groupBy("district").agg(F.collect_list("row").alias("rows")),
        "districts",
    )

    @F.pandas_udf("array<int>")
    def island(lengths: pd.Series, arrivals: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([
            evolve(some.tolist(), [x.tolist() for x in come], int(s))
            for some, come, s in zip(lengths, arrivals, seed, strict=True)
        ])

    islands = grouped.select(
        "district", F.col("rows.length").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
    )
    come = islands.withColumn("arrivals", F.array().cast("array<array<int>>"))
    for epoch in range(EPOCHS):
        elites = written(
            come.repartition("district", "island").select(
                "district", "island", island("lengths", "arrivals", F.col("island") + epoch * ISLANDS).alias("packing")
            ),
            "elites",
        )
        together = elites.groupBy("district").agg(F.collect_list("packing").alias("arrivals"))
        come = islands.join(together, "district")
    best = elites.groupBy("district").agg(F.min_by("packing", F.struct(F.array_max("packing"), "island")).alias("packing"))
    placed = grouped.join(best, "district").select(
        "district", F.inline(F.arrays_zip(F.col("rows").alias("row"), F.col("packing").alias("bin")))
    )
    sequence = (F.col("district") * DISTRICT * 4 + F.col("bin")).alias("sequence_id")
    bins = placed.groupBy("district", "bin").agg(F.collect_list("row").alias("rows"))
    # Offsets are running totals over the few pieces of a bin.
    totals = F.aggregate(
        "rows.length", F.array(F.lit(0).cast("long")),
        lambda sums, length: F.concat(sums, F.array(F.element_at(sums, -1) + length)),
    )
    return bins.select(
        sequence, F.inline(F.arrays_zip(F.col("rows").alias("row"), F.slice(totals, 1, F.size("rows")).alias("offset")))
    ).select("row.*", "sequence_id", "offset")
