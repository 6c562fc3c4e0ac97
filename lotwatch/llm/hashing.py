"""Words and word windows of whole texts as 64-bit hashes, computed for an Arrow column at once.

A word is a maximal run of bytes other than space and the five control characters from tab
to carriage return. Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_rng = np.random.RandomState(20240607)


def _random(n: int) -> np.ndarray:
    return _rng.randint(0, 2**32, n, dtype=np.uint64) << np.uint64(32) | _rng.randint(0, 2**32, n, dtype=np.uint64)


_BYTE_CODES = _random(256)
_PLACE_CODES = _random(64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    with np.errstate(over="ignore"):
        return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))])


_POWERS = _powers(_BASE, PIECE_BYTES)
_INVERSE_POWERS = _powers(_BASE_INVERSE, PIECE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextSlice:
    """Some texts of a string column as one byte array with the spans of their words.

    data: the UTF-8 bytes; starts, ends: each word's span; first_word: index of each text's first
    word, with the number of words at the end. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        whole = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
        self.data = whole[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        inside = ~_IS_SPACE[self.data]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        begins[inner] = inside[inner]
        stops[inner - 1] = inside[inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first_word = np.searchsorted(self.starts, self.bounds)
        self.n_words = np.diff(self.first_word)

    def words(self, fold_case: bool = False) -> np.ndarray:
        """One hash per word; fold_case takes A-Z as a-z."""
        return hash_spans(self.data, self.starts, self.ends, fold_case)

    def windows(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``width`` words inside one text, and the index of its first word."""
        left = np.repeat(self.first_word[1:], self.n_words) - np.arange(len(words))
        at = np.flatnonzero(left >= width)
        hashes = window_hashes(words, width)
        return (hashes[at] if len(hashes) else hashes), at


def slices(texts: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, TextSlice]]:
    """The column in runs of texts of about ``limit`` bytes, each with the row it begins at."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = int(sizes[at - 1]) if at else 0
        stop = max(int(np.searchsorted(sizes, done + limit, side="right")), at + 1)
        yield at, TextSlice(texts[at:stop])
        at = stop


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash the given ascending, disjoint byte spans."""
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        stop = max(int(np.searchsorted(ends, origin + PIECE_BYTES, side="right")), at + 1)
        size = int(ends[stop - 1]) - origin
        if size > PIECE_BYTES:  # a single word longer than a piece
            out[at] = _long_hash(codes[data[origin : origin + size]])
        else:
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(codes[data[origin : origin + size]] * _POWERS[:size], out=sums[1:])
            first = starts[at:stop] - origin
            out[at:stop] = (sums[ends[at:stop] - origin] - sums[first]) * _INVERSE_POWERS[first]
        at = stop
    return mix(out)


def _long_hash(codes: np.ndarray) -> np.uint64:
    """The hash of one word of more bytes than the table of powers has."""
    total, scale = 0, 1
    for at in range(0, len(codes), PIECE_BYTES):
        part = codes[at : at + PIECE_BYTES]
        total = (total + int((part * _POWERS[: len(part)]).sum(dtype=np.uint64)) * scale) % 2**64
        scale = scale * pow(_BASE, PIECE_BYTES, 2**64) % 2**64
    return np.uint64(total)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; empty for shorter texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * _PLACE_CODES[k]
    return mix(total)


def runs(place: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Value, start and end of each run of equal values."""
    if len(place):
        starts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        yield from zip(place[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(place)])
