"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, word edges included) in order of frequency. A document is ranked the
same way and compared with every profile by the out-of-place distance: the sum
of how far each of its n-grams stands from its place in the profile. The
nearest profile wins.

Defined results: texts that are null or hold no letter are ``und`` with score
0; equally near languages are settled in alphabetical order; rows without a
language or a letter teach nothing.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.llm.word_pool import slices

#: N-grams in a profile.
PROFILE_SIZE = 400
UNKNOWN = "und"
#: Bits of a character in an n-gram's number.
_BITS = 21


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every character; 0 for what is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _grams(text: str) -> np.ndarray:
    """The numbers of all n-grams of a text; 0 stands for a word's edge."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = (codes[:-2] << 2 * _BITS | pairs[1:])[codes[1:-1] != 0]
    return np.concatenate([codes[codes != 0], pairs, triples])


def _count(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
    return grams[first], np.diff(np.append(first, len(grams)))


def _ranked(grams: np.ndarray, most: int) -> np.ndarray:
    """The most frequent n-grams, first the most frequent; ties by number."""
    distinct, times = _count(grams)
    if len(distinct) > most:
        least = np.partition(times, -most)[-most]
        distinct, times = distinct[times >= least], times[times >= least]
    return distinct[np.lexsort((distinct, -times))][:most]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Profiles of the languages in ``labelled``: lang, gram, place (from 0).

    N-grams are counted over all rows; each batch sends its counts, not its
    texts, to the shuffle.
    """

    def counts(batches):
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for some in slices(list(texts)):
                    grams, times = _count(_grams("\n".join(some)))
                    yield pd.DataFrame({"lang": name, "gram": grams, "times": times})

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    totals = (
        rows.mapInPandas(counts, "lang string, gram bigint, times bigint")
        .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    return (
        totals.withColumn("place", F.row_number().over(order) - 1)
        .filter(F.col("place") < PROFILE_SIZE).select("lang", "gram", "place")
    )


def predict(text: Column, profiles: DataFrame) -> Column:
    """Language and score (0 to 1: how near its profile is) of a text column.

    ``profiles`` holds at most ``PROFILE_SIZE`` rows per language and travels
    to the tasks with the function.
    """
    table = profiles.toPandas()
    names = sorted(table["lang"].unique())
    grams, column = np.unique(table["gram"].to_numpy(np.int64), return_inverse=True)
    # Row l, column g: the place of n-gram g in language l, or -1.
    places = np.full((len(names), len(grams) + 1), -1, np.int64)
    places[np.searchsorted(names, table["lang"]), column] = table["place"]

    def nearest(content: str | None) -> tuple[str, float]:
        ranked = _ranked(_grams(content), PROFILE_SIZE) if content and names else []
        if not len(ranked) or not ranked.any():
            return UNKNOWN, 0.0
        at = np.searchsorted(grams, ranked)
        at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != ranked)] = len(grams)
        found = places[:, at]
        far = np.where(found < 0, PROFILE_SIZE, np.abs(found - np.arange(len(ranked)))).sum(axis=1)
        best = int(far.argmin())
        return names[best], 1.0 - float(far[best]) / (PROFILE_SIZE * len(ranked))

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return language(text)
