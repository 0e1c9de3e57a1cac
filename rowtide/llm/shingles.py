"""Sets of hashed word shingles for blocks of texts."""

from __future__ import annotations

import numpy as np

# White space becomes a space, A-Z lower case.
_PLAIN = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256)).lower()
_LETTER = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in `data`, whose words are separated by spaces."""
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = data.find(b" ", low + SLICE_BYTES)
        high = len(data) if high < 0 else high
        letters = np.frombuffer(data, np.uint8, high - low, low)
        inside = letters != 32
        borders = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        first, sizes = borders[::2], borders[1::2] - borders[::2]
        if len(first):
            letters = letters[inside]
            at = np.cumsum(sizes) - sizes
            place = np.arange(len(letters)) - np.repeat(at, sizes)
            weight = np.multiply.accumulate(np.full(int(sizes.max()), _ODD))
            starts.append(first + low)
            hashes.append(mix(np.add.reduceat(_LETTER[letters] * weight[place], at)))
        low = high
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of `width` words.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    bodies = [x.encode().translate(_PLAIN) for x in texts]
    starts, words = hash_words(b" ".join(bodies))
    ends = np.cumsum(np.fromiter(map(len, bodies), np.int64, len(bodies)) + 1)
    borders = np.searchsorted(starts, ends).tolist()
    rows = max(len(words) - width + 1, 0)
    joined = np.full(rows, np.uint64(width))
    for k in range(width):
        joined = mix(joined * _ODD + words[k:k + rows])
    found, low = [], 0
    for high in borders:
        if high - low >= width:
            found.append(np.unique(joined[low:high - width + 1]))
        else:
            few = np.full(min(1, high - low), np.uint64(high - low))
            for word in words[low:high]:
                few = mix(few * _ODD + word)
            found.append(few)
        low = high
    return found
