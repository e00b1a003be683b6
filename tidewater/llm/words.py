"""Words of whole texts as 64-bit hashes, computed over an Arrow column's bytes.

A text's words are its runs of bytes other than space and ``\\t\\n\\v\\f\\r``. UTF-8
never uses these bytes inside another character, so bytes give the words that
characters would. Work goes in slices of about a megabyte, whatever the column holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A random number for each byte; the second table reads A-Z as a-z.
EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = EXACT.copy()
LOWER[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]

_powers: list[np.ndarray] = []


def _powers_to(n: int) -> list[np.ndarray]:
    """The powers of the base and of its inverse (modulo 2^64), n of each at least."""
    if not _powers or len(_powers[0]) < n:
        _powers.clear()
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers.append(np.multiply.accumulate(factors))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, from one running sum over all of them."""
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins and ends in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def parts(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps that hold several copies of their texts."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def slices(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes where no word is cut: at the ends of texts or before white space."""
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        to = min(at + SLICE_BYTES, end)
        if to < end:
            text_end = int(bounds[np.searchsorted(bounds, to, "right") - 1])
            if text_end > at:
                to = text_end
            else:
                space = np.flatnonzero(SPACE[data[at + 1 : to]])
                while not len(space) and to < end:
                    to = min(end, to + 4 * (to - at))
                    space = np.flatnonzero(SPACE[data[at + 1 : to]])
                if len(space):
                    to = at + 1 + int(space[-1])
        yield at, to
        at = to


def word_spans(data: np.ndarray, bounds: np.ndarray, at: int, to: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in one slice, relative to it; texts never share a word."""
    inside = ~SPACE[data[at:to]]
    edges = bounds[np.searchsorted(bounds, at, "left") : np.searchsorted(bounds, to, "right")] - at
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = np.zeros(to - at + 1, bool)
    last[1:] = inside
    last[1:-1] &= ~inside[1:]
    begins = edges[edges < to - at]
    first[begins] = inside[begins]
    last[edges[edges > 0]] = inside[edges[edges > 0] - 1]
    return np.flatnonzero(first), np.flatnonzero(last)


def scan_words(texts: pa.Array | pa.ChunkedArray, table: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes and lengths (in characters) of all words in order, and the range that each text has.

    Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; a null text has none.
    """
    data, bounds = text_bytes(texts)
    hashes, lengths, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, to in slices(data, bounds):
        part = data[at:to]
        starts, ends = word_spans(data, bounds, at, to)
        hashes.append(span_hashes(part, starts, ends, table))
        characters = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        lengths.append(characters[ends] - characters[starts])
        places.append(starts + at)
    return np.concatenate(hashes), np.concatenate(lengths), np.searchsorted(np.concatenate(places), bounds, "left")


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by where it starts: ``len(words) - size + 1`` of them."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + words[i : i + n])
    return out
