"""Vectorized hashes of byte spans and words.

A span's hash joins two polynomials in its bytes modulo the prime 2^31 - 1, taken
from running sums over the whole block, so that a hash costs the same for any
length of span. A prime modulus matters: modulo a power of two, some regular texts
collide whatever the base is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PRIME = 2**31 - 1
BASES = (0x3C6EF372, 0x1B873593)
#: Values worked on at a time, so that they stay in the processor's cache.
CHUNK = 1 << 14
#: Bytes whose words are hashed together.
PART = 1 << 18
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo the prime, kept for the next block."""
    out = _powers.get(base)
    if out is None or len(out) < n:
        out, done = np.ones(max(n, 1 << 16), np.uint32), 1
        while done < len(out):
            more = min(done, len(out) - done)
            out[done : done + more] = out[:more] * np.uint64(pow(base, done, PRIME)) % np.uint64(PRIME)
            done += more
        if n <= 1 << 23:
            _powers[base] = out
    return out[:n]


def _fold(x: np.ndarray) -> np.ndarray:
    """Smaller numbers with the same remainder: below 2^34 from any, below 2^31 + 8 from those."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


def running_hash(values: np.ndarray) -> np.ndarray:
    """Sums from which `span_hash` takes the hash of any span; values are bytes or 64-bit words.

    Of a 64-bit word, which is a hash itself, each polynomial takes one half.
    """
    out = np.zeros((2, len(values) + 1), np.uint64)
    for i, base in enumerate(BASES):
        power = powers(base, len(values))
        part = values if values.dtype == np.uint8 else values.view(np.uint32)[i::2]
        for a in range(0, len(values), CHUNK):
            symbols = part[a : a + CHUNK].astype(np.uint64) + np.uint64(1)
            out[i, a + 1 : a + 1 + CHUNK] = _fold(symbols * power[a : a + CHUNK])
        np.cumsum(out[i], out=out[i])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans have equal hashes wherever they lie."""
    out = np.zeros(len(start), np.uint64)
    for sums, base in zip(running, BASES, strict=True):
        inverse = powers(pow(base, -1, PRIME), len(sums))
        for a in range(0, len(start), CHUNK):
            first, last = start[a : a + CHUNK], end[a : a + CHUNK]
            half = _fold(_fold(_fold(_fold(sums[last] - sums[first])) * inverse[first]))
            half -= np.uint64(PRIME) * (half >= np.uint64(PRIME))
            out[a : a + CHUNK] = (out[a : a + CHUNK] << np.uint64(31)) + half
    return mix(out + np.uint64(1))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def find_words(data: np.ndarray, bounds: np.ndarray, of: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each document.

    A word is a run of bytes other than `SEPARATORS` within one document, or of
    those that the 256 flags `of` select; bounds are the documents' first bytes,
    then the end.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = of[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, bounds)


def running_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, np.ndarray, int]]:
    """`running_hash` for some words after the other, which takes less memory than for all: which words, the sums, and where these begin.

    Words are in the order of the text and don't overlap.
    """
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(starts, begin + PART)))
        yield slice(first, last), running_hash(data[begin : ends[last - 1]]), begin
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words that `find_words` finds."""
    out = np.zeros(len(starts), np.uint64)
    for part, running, begin in running_parts(data, starts, ends):
        out[part] = span_hash(running, starts[part] - begin, ends[part] - begin)
    return out


def room(bounds: np.ndarray) -> np.ndarray:
    """For each position, how many items its document has from there on."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
