"""Quality rules for documents, with repeats found by suffix arrays.

The words of a batch of documents are sorted by suffix (prefix doubling in
numpy, over all documents at once). The longest common prefix of neighbouring
suffixes gives, for every word, the longest passage starting there that
occurs again in the same document; together these are the document's maximal
repeated passages. Their spans are united, and a document is rejected when
they cover too much of it or when a single one is too long.

Words are runs of characters other than ASCII white space. Null and empty
texts have no words; they fail the minimum length and are rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.word_pool import give_back, lots

#: The fewest words a document may have.
LEAST_WORDS = 20
#: Words in a window, and the largest percentage of words in repeated windows.
WINDOW, MOST_REPEATED = 8, 30
#: A repeated passage counts from this many words on.
PASSAGE = 5
#: The largest share of words in repeated passages.
MOST_COVERED = 0.5
#: The largest share of a document that one repeated passage may be.
MOST_IN_ONE = 0.35

#: Bytes of text that are searched for repeats together (bounds memory).
TOGETHER = 1_000_000

_SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACE = " \t\n\v\f\r"

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "passage_words bigint, longest_passage bigint, base_failed boolean, kept boolean"
)


def repeat_lengths(document: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage starting there that
    starts elsewhere in the same document too.

    ``document`` (ascending) and ``word`` number each position's document and
    word. Works in O(n log n) on arrays, whatever the texts repeat.
    """
    n = len(word)
    if not n:
        return np.zeros(0, np.int64)
    # One closing mark per document, unlike any word, ends its passages.
    ends = np.flatnonzero(np.append(document[1:] != document[:-1], True))
    total = n + len(ends)
    at = np.arange(n) + (np.cumsum(np.append(0, document[1:] != document[:-1])))
    keys = np.empty(total, np.int64)
    keys[at] = document * (int(word.max()) + 1) + word
    marks = np.setdiff1d(np.arange(total), at, assume_unique=True)
    keys[marks] = int(keys[at].max()) + 1 + np.arange(len(marks))
    order = np.argsort(keys, kind="stable")
    rank = _ranks(keys[order], order, np.zeros(total, np.int32), 0)
    levels, step = [rank], 1
    counts = np.bincount(rank, minlength=total)
    active = np.flatnonzero(counts[rank] > 1)
    while len(active):
        # Passages of 2 * step words are equal if both of their halves are.
        following = rank[np.minimum(active + step, total - 1)]
        order = active[np.lexsort((following, rank[active]))]
        left, right = rank[order], rank[np.minimum(order + step, total - 1)]
        group = np.append(True, left[1:] != left[:-1])
        new = group | np.append(True, right[1:] != right[:-1])
        place = np.arange(len(order))
        begun = np.maximum.accumulate(np.where(group, place, 0))
        part = np.maximum.accumulate(np.where(new, place, 0))
        following = rank.copy()
        following[order] = left + part - begun
        rank, step = following, step * 2
        levels.append(rank)
        shared = np.append(part[1:] == part[:-1], False)
        active = np.sort(order[shared | np.append(False, shared[:-1])])
    suffixes = np.empty(total, np.int64)
    suffixes[rank] = np.arange(total)
    common = _common_prefix(suffixes[:-1], suffixes[1:], levels, total)
    longest = np.zeros(total, np.int64)
    longest[suffixes[1:]] = common
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common)
    return longest[at]


def _ranks(keys: np.ndarray, order: np.ndarray, out: np.ndarray, first: int) -> np.ndarray:
    """Rank of each position: how many positions have smaller keys."""
    new = np.append(True, keys[1:] != keys[:-1])
    out[order] = first + np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return out


def _common_prefix(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], total: int) -> np.ndarray:
    """Words that the suffixes at ``a`` and ``b`` have in common."""
    length = np.zeros(len(a), np.int64)
    alive = np.flatnonzero(levels[0][a] == levels[0][b])
    for k in range(len(levels) - 1, -1, -1):
        x, y = a[alive] + length[alive], b[alive] + length[alive]
        inside = np.maximum(x, y) < total
        same = alive[inside][levels[k][x[inside]] == levels[k][y[inside]]]
        length[same] += 1 << k
    return length


def covered(document: np.ndarray, lengths: np.ndarray, least: int, documents: int) -> np.ndarray:
    """Words per document inside repeated passages of at least ``least`` words."""
    starts = np.arange(len(lengths))
    reach = np.maximum.accumulate(np.where(lengths >= least, starts + lengths, 0)) if len(lengths) else lengths
    return np.bincount(document[reach > starts], minlength=documents).astype(np.int64)


def _measure(texts: list[str]) -> pd.DataFrame:
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = [_WORD.findall(text) for text in texts]
    n = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter((numbers[w] for some in words for w in some), np.int64, int(n.sum()))
    document = np.repeat(np.arange(len(texts)), n)
    lengths = repeat_lengths(document, flat)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, document, lengths)
    lines = [[line for line in text.split("\n") if line.strip(_SPACE)] for text in texts]
    out = pd.DataFrame({
        "n_words": n,
        "word_chars": [len(text) - sum(map(text.count, _SPACE)) for text in texts],
        "n_symbols": [sum(map(text.count, _SYMBOLS)) for text in texts],
        "n_dup_lines": [len(some) - len(set(some)) for some in lines],
        "n_repeat_words": covered(document, lengths, WINDOW, len(texts)),
        "passage_words": covered(document, lengths, PASSAGE, len(texts)),
        "longest_passage": longest,
    })
    out["base_failed"] = (n < LEAST_WORDS) | (100 * out.n_repeat_words > MOST_REPEATED * n)
    repeats = (out.passage_words > MOST_COVERED * n) | (out.longest_passage > MOST_IN_ONE * n)
    out["kept"] = ~(out.base_failed | repeats)
    return out


def measure(text: Column) -> Column:
    """Counts and verdict of a text column, as a struct (see ``MEASURES``)."""

    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        parts = []
        for some in lots(texts, TOGETHER):
            parts.append(_measure(some.to_pylist()))
            give_back()
        found = pd.concat(parts, ignore_index=True) if parts else _measure([])
        return pa.RecordBatch.from_pandas(found, preserve_index=False).to_struct_array()

    return measures(text)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, columns unchanged."""
    return docs.filter(measure(docs[text])["kept"])
