"""I-Match fingerprints of documents.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither common words nor rare ones, such as typing errors. A document's sorted
distinct lexicon terms are hashed once per randomised sub-lexicon. Each of
these is a chain that halves the lexicon again and again; a document uses the
narrowest link that still holds one of its terms, so short and long texts are
judged alike. The fingerprint lists these hashes, and the likeness of two
fingerprints is the share of hashes they have in common.

A term of the band occurs in at least one of ``exp(MOST_IDF)`` documents, so
the lexicon holds at most that many times the mean number of distinct terms of
a document, whatever the size of the corpus. It is kept as a fixed bit table.

Defined results: null and empty texts share one fingerprint, as do texts
without any term; a document without lexicon terms uses all its terms.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The band of inverse document frequency, ln(documents / documents with it).
LEAST_IDF, MOST_IDF = 1.5, 6.0
#: Randomised sub-lexicons, and so hashes in a fingerprint.
LEXICONS = 16
#: 64-bit words of the lexicon's bit table.
TABLE_WORDS = 1 << 14


def terms(text: Column) -> Column:
    """Distinct lower-case terms of a text, as 64-bit hashes."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _place(term: Column) -> tuple[Column, Column]:
    """Word and bit of a term in the lexicon's table."""
    return F.shiftrightunsigned(term, 6).bitwiseAND(F.lit(TABLE_WORDS - 1)).cast("int"), term.bitwiseAND(F.lit(63)).cast("int")


def lexicon(docs: DataFrame, text: str = "text") -> Column:
    """The terms of ``docs`` within the band, as a bit table."""
    documents = docs.count()
    counted = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    band = counted.filter(
        (F.col("count") >= max(2, documents / math.exp(MOST_IDF))) & (F.col("count") <= documents / math.exp(LEAST_IDF))
    )
    word, bit = _place(F.col("term"))
    # At most TABLE_WORDS rows, however large the corpus.
    rows = band.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 AS int))")).alias("bits")).collect()
    table = ["0"] * TABLE_WORDS
    for row in rows:
        table[row["word"]] = str(row["bits"])
    return F.split(F.lit(",".join(table)), ",").cast("array<bigint>")


def _narrowness(k: int) -> Callable[[Column], Column]:
    """How deep a term reaches into sub-lexicon ``k``: the lowest set bit of a
    random number, which half of all terms have first, a quarter second, ..."""

    def depth(term: Column) -> Column:
        number = F.xxhash64(term, F.lit(k))
        return number.bitwiseAND(-number)

    return depth


def _narrowest_hash(terms_: Column, tops: Column, k: int) -> Column:
    """Hash of the terms in the narrowest link of sub-lexicon ``k``."""
    within = F.filter(terms_, lambda term: _narrowness(k)(term) == F.get(tops, F.lit(k)))
    return F.substring(F.lpad(F.hex(F.xxhash64(within)), 16, "0"), 7, 10)


def add_fingerprint(docs: DataFrame, table: Column, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``.

    Steps are separate projections so that each is computed once per row.
    """
    kept = docs.columns
    found, own, tops = (f"{name}_{step}" for step in ("found", "own", "tops"))

    def listed(term: Column) -> Column:
        word, bit = _place(term)
        return F.getbit(F.get(table, word), bit) == 1

    every = docs.withColumn(found, terms(F.col(text)))
    band = every.withColumn(own, F.sort_array(F.filter(found, listed)))
    used = band.withColumn(own, F.when(F.size(own) > 0, F.col(own)).otherwise(F.sort_array(found)))
    narrowest = used.withColumn(tops, F.array(*(F.array_max(F.transform(own, _narrowness(k))) for k in range(LEXICONS))))
    hashes = (_narrowest_hash(F.col(own), F.col(tops), k) for k in range(LEXICONS))
    return narrowest.select(*kept, F.lower(F.concat_ws("-", *hashes)).alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes that two fingerprints have in common, 0 to 1."""
    same = F.zip_with(F.split(one, "-"), F.split(other, "-"), lambda a, b: a == b)
    return F.size(F.filter(same, lambda equal: equal)) / F.lit(float(LEXICONS))
