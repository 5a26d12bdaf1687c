"""Sets of word shingles as 64-bit hashes, computed on whole arrays of bytes.

Words are runs of bytes without ASCII white space, with A-Z lower-cased.  A text with at
least ``SIZE`` words gives its runs of ``SIZE`` words, a shorter one its whole sequence,
and one without words nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 5
BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = _random.integers(1, 1 << 62, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text's bytes, in order."""
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = data[at:end]
        word = ~_SPACE[part]
        edge = np.flatnonzero(np.diff(np.concatenate(([False], word, [False])).view(np.int8)))
        starts, ends = edge[::2], edge[1::2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * powers(_BASE, len(part)), out=sums[1:])
        found.append(mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(part) + 1)[starts]
                           + (ends - starts).astype(np.uint64)))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of a sequence of word hashes."""
    n = max(1, len(words) - SIZE + 1) if len(words) else 0
    total = np.zeros(n, np.uint64)
    for k in range(min(SIZE, len(words))):
        total += words[k:k + n] * _PLACES[k]
    return np.unique(mixed(total))


def text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of every text of an Arrow string array; null and empty texts have none."""
    return map(shingle_set, text_words(texts))


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of every text of an Arrow string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        # Short texts are hashed together: a block holds as many as fit.
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1)
        part = data[offsets[low]:offsets[high]]
        cuts = offsets[low:high + 1] - offsets[low]
        if high - low == 1:
            yield word_hashes(part)
        else:
            # A blank between texts keeps their words apart.
            spaced = np.full(len(part) + high - low, 32, np.uint8)
            spaced[np.arange(len(part)) + np.repeat(np.arange(high - low), np.diff(cuts))] = part
            word = ~_SPACE[spaced]
            starts = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
            words = word_hashes(spaced)
            bounds = np.searchsorted(starts, cuts + np.arange(high - low + 1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield words[a:b]
        low = high
