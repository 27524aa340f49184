"""Simple-8b: packs varying counts of small integers into 64-bit words.

The top four bits of a word select how many integers it holds and how wide
they are; the other sixty hold them, the first lowest.  An integer wider than
sixty bits leaves a zero in its place and is kept, with that place, in a list
of escapes.  For every block of words the place of its first integer is kept,
so that any range is decoded without what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: (integers in a word, bits of each) by selector; fewer selectors would pack worse.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]

#: Words between two kept places.
BLOCK_WORDS = 256

_COUNTS = np.array([count for count, _ in LAYOUTS])


@dataclass
class PackedWords:
    words: np.ndarray  # uint64
    offsets: np.ndarray  # place of the first integer of every block of words
    escape_places: np.ndarray
    escape_values: np.ndarray  # uint64
    size: int


def pack(values: np.ndarray) -> PackedWords:
    """Packs unsigned integers, each word as full as the next ones allow."""
    values = values.astype(np.uint64)
    n = len(values)
    wide = np.flatnonzero(values >> np.uint64(60))
    escapes = values[wide]
    values[wide] = 0
    # A place takes the fullest word whose layout fits the integers from there on.
    # Past the end, zeros fill a word up.
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    best = np.full(n, len(LAYOUTS) - 1, np.int8)
    widest, seen = values.copy(), 1
    for selector in range(len(LAYOUTS) - 2, -1, -1):
        count, bits = LAYOUTS[selector]
        for k in range(seen, count):
            np.maximum(widest, padded[k : k + n], out=widest)
        seen, fits = count, widest < np.uint64(1 << bits)
        if not fits.any():
            break
        best[fits] = selector
    following = (np.arange(n) + _COUNTS[best]).tolist()
    places, place = [], 0
    while place < n:
        places.append(place)
        place = following[place]
    places = np.array(places, np.int64)
    selectors = best[places] if n else np.zeros(0, np.int64)
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selectors == selector)
        for k in range(count if len(own) else 0):
            words[own] |= padded[places[own] + k] << np.uint64(k * bits)
    return PackedWords(words, places[::BLOCK_WORDS], wide, escapes, n)


def unpack(packed: PackedWords, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The integers from ``start`` up to ``stop``, reading only their blocks."""
    stop = packed.size if stop is None else min(stop, packed.size)
    if start >= stop:
        return np.zeros(0, np.uint64)
    first = int(np.searchsorted(packed.offsets, start, side="right")) - 1
    last = int(np.searchsorted(packed.offsets, stop, side="left"))
    words = packed.words[first * BLOCK_WORDS : last * BLOCK_WORDS]
    base = int(packed.offsets[first])
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    places = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selectors == selector)
        for k in range(count if len(own) else 0):
            values[places[own] + k] = (words[own] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    a, b = np.searchsorted(packed.escape_places, [base, base + len(values)])
    values[packed.escape_places[a:b] - base] = packed.escape_values[a:b]
    return values[start - base : stop - base]
