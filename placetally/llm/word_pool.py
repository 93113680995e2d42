"""Token ids per distinct word, remembered within a Python worker.

Both tokenizers used here split text into words that never influence each
other, so each distinct word needs encoding only once. The pool keeps the ids
of the words seen so far in one flat array and assembles the ids of whole
texts by gathering from it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words remembered before the pool starts afresh (bounds its memory).
POOL_WORDS = 400_000


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s+n]`` for each start and length."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class _Index(dict):
    """Word numbers; a word asked for the first time gets the next one."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordPool:
    """``encode_words`` maps a list of words to their flat ids and lengths."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words = encode_words
        self._clear()

    def _clear(self) -> None:
        self.index = _Index()
        self.flat = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def ids(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids of texts given as lists of words, and tokens per text."""
        if len(self.index) > POOL_WORDS:
            self._clear()
        known = len(self.index)
        counts = np.asarray(texts.value_lengths()).astype(np.int64)
        coded = texts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        words = numbers[np.asarray(coded.indices)]
        if len(self.index) > known:
            flat, lengths = self.encode_words(list(islice(self.index, known, None)))
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths])
        lengths = self.lengths[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return gather(self.flat, self.starts[words], lengths), np.diff(ends)


def give_back() -> None:
    """Return memory that Arrow and the C library keep for later batches. Python
    workers wait beside each other between stages, and none needs what the last
    one used."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def lots(texts: pa.Array, most: int = 3_000_000) -> Iterator[pa.Array]:
    """Split a column of texts, nulls made empty, into runs of about ``most``
    bytes, to bound memory."""
    texts = texts.fill_null("")
    lot = np.cumsum(np.asarray(pc.binary_length(texts)).astype(np.int64)) // most
    ends = [0, *(np.flatnonzero(np.diff(lot)) + 1).tolist(), len(texts)]
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        if end > start:
            yield texts.slice(start, end - start)


def slices(texts: list, most: int = 3_000_000) -> Iterator[list]:
    """The same for a list of texts without nulls."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]
