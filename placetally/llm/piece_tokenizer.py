"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Text is split where no vocabulary piece can reach across: between characters
that no piece holds side by side, such as a letter and the comma after it. The
distinct words of a batch are laid out as one flat symbol array; every round
finds the best-scored adjacent pair of each word, merges its leftmost
occurrence in all words at once and compacts the arrays, until no pair of any
word is in the vocabulary. Where it provably changes nothing, all occurrences
of the best pair are merged in the same round. Words that are still open after
many rounds are finished one by one, which keeps very long ones fast.

Defined results: null and empty text give no tokens; null ids decode to an
empty text; characters outside the vocabulary become their UTF-8 byte pieces.
"""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from placetally.llm.word_pool import WordPool, gather, lots

SPACE = "▁"
#: Tokens decoded together, or those of one text if it has more (bounds memory).
DECODED = 250_000
#: Rounds of merges before the words still open are finished one by one.
ROUNDS = 100
_NO_PAIR = np.iinfo(np.int32).max
#: Spreads pairs of symbols over the table of merges (2**64 by the golden ratio).
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """The tables of a SentencePiece BPE model file, as numpy arrays."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.vocab_size()
        self.size = size
        self.unknown = source.unk_id()
        pieces = [source.id_to_piece(i) for i in range(size)]
        self.bytes = np.zeros(256, np.int32)
        self.byte_of = np.full(size, -1, np.int32)
        normal: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if source.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.byte_of[i] = int(piece[3:5], 16)
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                normal[piece] = i
        # Characters that only occur inside pieces get symbols past the vocabulary.
        chars = sorted({c for piece in normal for c in piece if c not in normal})
        self.symbols = normal | {c: size + k for k, c in enumerate(chars)}
        self.others = size + len(chars)
        self.symbol_of = np.arange(self.others, self.others + 0x110000, dtype=np.int32)
        for piece, symbol in self.symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = symbol
        self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE)]
        self.joined = _joined(normal)
        order = {s: r for r, s in enumerate(sorted({source.get_score(i) for i in normal.values()}, reverse=True))}
        self.tied = np.bincount([order[source.get_score(i)] for i in normal.values()]) > 1
        merges = sorted(
            (self.symbols[piece[:k]] << 32 | self.symbols[piece[k:]], order[source.get_score(i)], i)
            for piece, i in normal.items()
            for k in range(1, len(piece))
            if piece[:k] in self.symbols and piece[k:] in self.symbols
        )
        self._tabulate(*(np.array(x, np.int64) for x in zip(*merges, strict=True)))
        self.spaced = np.array([piece.startswith(SPACE) for piece in pieces])
        texts = [self._surface(i, piece, source) for i, piece in enumerate(pieces)]
        self.text_lengths = np.fromiter(map(len, texts), np.int64, size)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _surface(self, i: int, piece: str, source) -> bytes:
        if source.is_control(i):
            return b""
        if source.is_unknown(i):
            return " ⁇ ".encode()
        return bytes([self.byte_of[i]]) if self.byte_of[i] >= 0 else piece.replace(SPACE, " ").encode()

    def _tabulate(self, pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> None:
        """Lay the merges out as a hash table; a pair whose slot is taken goes to the next free one."""
        bits = (4 * len(pairs)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.pairs = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, _NO_PAIR, np.int32)
        self.merged = np.zeros(1 << bits, np.int32)
        left, at = np.arange(len(pairs)), self._slots(pairs)
        while len(left):
            free = np.flatnonzero(self.pairs[at] < 0)
            slots, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.pairs[slots] = pairs[left[placed]]
            self.ranks[slots] = ranks[left[placed]]
            self.merged[slots] = merged[left[placed]]
            left, at = np.delete(left, placed), (np.delete(at, placed) + 1) % len(self.pairs)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _SPREAD >> self.shift).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (low merges first) and merged symbol of adjacent symbols."""
        pairs = left.astype(np.int64) << 32 | right
        at = self._slots(pairs)
        found = self.pairs[at]
        other = np.flatnonzero((found != pairs) & (found >= 0))
        while len(other):
            at[other] = (at[other] + 1) % len(self.pairs)
            found = self.pairs[at[other]]
            other = other[(found != pairs[other]) & (found >= 0)]
        return self.ranks[at], self.merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and id counts of words."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.symbol_of[codes]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        done_word, done_symbol = [], []
        rank, merged = np.full(len(symbol), _NO_PAIR, np.int32), np.zeros(len(symbol), np.int32)
        stale = np.arange(len(symbol) - 1)
        rounds = 0
        while len(symbol):
            # Only pairs next to a merge of the last round have a new rank.
            inside = stale[word[stale] == word[stale + 1]]
            rank[stale] = _NO_PAIR
            rank[inside], merged[inside] = self.rank(symbol[inside], symbol[inside + 1])
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            open_ = best != _NO_PAIR
            if not open_.all():
                done_word.append(word[~open_])
                done_symbol.append(symbol[~open_])
                word, symbol, rank, merged, best = (x[open_] for x in (word, symbol, rank, merged, best))
                if not len(word):
                    break
            rounds += 1
            if rounds > ROUNDS:
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                for number, some in zip(word[first], np.split(symbol, first[1:]), strict=True):
                    done_symbol.append(self._merge_singly(some.tolist()))
                    done_word.append(np.full(len(done_symbol[-1]), number))
                break
            take = self._merges(word, symbol, rank, merged, best)
            symbol = np.where(take, merged, symbol)
            keep = np.append(True, ~take[:-1])
            word, symbol, rank, merged, take = (x[keep] for x in (word, symbol, rank, merged, take))
            stale = np.flatnonzero((take | np.append(take[1:], False))[:-1])
            rank[-1] = _NO_PAIR
        word = np.concatenate([np.empty(0, np.int32), *done_word])
        symbol = np.concatenate([np.empty(0, np.int32), *done_symbol])
        order = np.argsort(word, kind="stable")
        return self._to_ids(word[order], symbol[order], len(words))

    def _merges(self, word, symbol, rank, merged, best) -> np.ndarray:
        """Where to merge a symbol with its successor in this round."""
        at = np.flatnonzero(rank == best)
        # Of overlapping occurrences (aaa) every second one counts, from the left.
        run = np.flatnonzero(np.append(True, np.diff(at) != 1))
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[place % 2 == 0]
        leading = np.append(True, word[at[1:]] != word[at[:-1]])
        if not leading.all():
            # Merging all at once is exact unless a merge creates a better pair nearby,
            # or an equal one, as between runs of spaces of any length.
            several = np.zeros(int(word[-1]) + 1, bool)
            several[word[at[~leading]]] = True
            some = at[several[word[at]]]
            new = merged[some]
            before, after = np.maximum(some - 1, 0), np.minimum(some + 2, len(word) - 1)
            worst = np.full(len(some), _NO_PAIR, np.int32)
            for left, right, near in (
                (symbol[before], new, before), (new, symbol[after], after),
                (new, new, before), (new, new, after),
            ):
                found, _ = self.rank(left, right)
                worst = np.minimum(worst, np.where(word[near] == word[some], found, _NO_PAIR))
            risky = np.zeros(len(several), bool)
            risky[word[some[(worst < best[some]) | self.tied[best[some]]]]] = True
            at = at[leading | ~risky[word[at]]]
        take = np.zeros(len(word), bool)
        take[at] = True
        return take

    def _merge_singly(self, symbols: list[int]) -> np.ndarray:
        """Merge the best pair of one word, the leftmost of equal ones, until none is left."""
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        symbols.append(-1)
        ranks, merged = self.rank(np.array(symbols[:-1]), np.array(symbols[1:]))
        known = dict(zip(pairwise(symbols), zip(ranks.tolist(), merged.tolist(), strict=True), strict=True))
        waiting = [(known[pair][0], i, pair) for i, pair in enumerate(pairwise(symbols)) if known[pair][0] != _NO_PAIR]
        heapify(waiting)
        while waiting:
            _, i, pair = heappop(waiting)
            gone = after[i]
            if (symbols[i], symbols[gone]) != pair:
                continue
            symbols[i], symbols[gone] = known[pair][1], -1
            after[i] = after[gone]
            if after[i] < len(before):
                before[after[i]] = i
            for left in (before[i], i):
                pair = symbols[left], symbols[after[left]]
                if left < 0 or pair[1] < 0:
                    continue
                if pair not in known:
                    rank, new = self.rank(np.array(pair[:1]), np.array(pair[1:]))
                    known[pair] = int(rank[0]), int(new[0])
                if known[pair][0] != _NO_PAIR:
                    heappush(waiting, (known[pair][0], left, pair))
        return np.array([symbol for symbol in symbols if symbol >= 0], np.int32)

    def _to_ids(self, word, symbol, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their UTF-8 byte pieces."""
        outside = symbol >= self.size
        if outside.any():
            chars = {k: c for c, k in self.symbols.items() if k >= self.size}
            distinct, inverse = np.unique(symbol[outside], return_inverse=True)
            texts = [(chars.get(int(s)) or chr(int(s) - self.others)).encode("utf-8", "replace") for s in distinct]
            n = np.fromiter(map(len, texts), np.int64, len(texts))
            times = np.ones(len(symbol), np.int64)
            times[outside] = n[inverse]
            flat = gather(self.bytes[np.frombuffer(b"".join(texts), np.uint8)], (np.cumsum(n) - n)[inverse], n[inverse])
            outside = np.repeat(outside, times)
            word, symbol = np.repeat(word, times), np.repeat(symbol, times)
            symbol[outside] = flat
        return symbol.astype(np.int32), np.bincount(word, minlength=n_words).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of flat ids: spaces restored, the leading one taken off."""
        lengths = self.text_lengths[ids]
        data = gather(self.text_bytes, self.text_starts[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        first = np.concatenate([[0], np.cumsum(counts)])
        texts = []
        for i in range(len(counts)):
            raw = data[ends[i]:ends[i + 1]]
            if raw[:1] == b" ":
                at = first[i] + np.argmax(lengths[first[i]:first[i + 1]] > 0)
                raw = raw[int(self.spaced[ids[at]]):]
            texts.append(_utf8(raw))
        return texts


def _joined(pieces: Iterable[str]) -> np.ndarray:
    """For every two bytes whether text may not be cut between them: inside a
    character, or where some piece holds both side by side."""
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True
    data = np.frombuffer("\0".join(pieces).replace(SPACE, " ").encode(), np.uint8)
    joined[data[:-1], data[1:]] = True
    return joined


def _utf8(raw: bytes) -> str:
    """Decode; every byte that is not part of a character becomes U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        out = []
        while raw:
            try:
                return "".join([*out, raw.decode()])
            except UnicodeDecodeError as bad:
                out.append(raw[:bad.start].decode() + "�")
                raw = raw[bad.start + 1:]
        return "".join(out)


_LOADED: dict[bytes, tuple[PieceModel, WordPool]] = {}


def _load(model: bytes) -> tuple[PieceModel, WordPool]:
    """The model's tables, built once per Python worker."""
    if model not in _LOADED:
        tables = PieceModel(model)
        _LOADED[model] = tables, WordPool(tables.encode_words)
    return _LOADED[model]


def _words(texts: pa.Array, joined: np.ndarray) -> pa.ListArray:
    """The words of texts, cut between bytes that are not ``joined``. Every text
    that is not empty begins with one more space."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    _, offsets, content = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[:ends[-1]]
    cut = np.append(True, ~joined[data[:-1], data[1:]])[:len(data)]
    cut[ends[ends < len(data)]] = True
    starts = np.append(np.flatnonzero(cut), len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), content)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), words)


def encode(text: Column, model: bytes) -> Column:
    """Token ids (array of int) of a text column, without begin or end ids.

    ``model`` is the content of a SentencePiece BPE model file with identity
    normalisation.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        tables, pool = _load(model)
        parts = [pool.ids(_words(some, tables.joined)) for some in lots(texts)]
        counts = np.concatenate([np.empty(0, np.int64), *(n for _, n in parts)])
        flat = np.concatenate([np.empty(0, np.int32), *(f for f, _ in parts)])
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of a column of token ids."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        tables, _ = _load(model)
        lot = np.cumsum(np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)) // DECODED
        starts = [0, *(np.flatnonzero(np.diff(lot)) + 1).tolist(), len(lists)]
        parts = []
        for start, end in pairwise(starts):
            some = lists.slice(start, end - start)
            counts = np.asarray(some.value_lengths().fill_null(0)).astype(np.int64)
            parts.append(pa.array(tables.decode(np.asarray(some.flatten().fill_null(tables.unknown)), counts), pa.string()))
        return pa.concat_arrays(parts)

    return texts(ids)
