"""64-bit hashes of words, word shingles and byte windows, computed with numpy on whole blocks of text.

A block is the concatenation of several texts. One running polynomial sum over its
bytes gives the hash of any span by a subtraction, so every word or window of the
block is hashed without a Python loop. Equal spans always hash alike; different
spans collide with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Hashing a block takes about 70 times its size.
BLOCK_BYTES = 500_000
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SHINGLE_WORDS = 5


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, 2 * BLOCK_BYTES), _powers(pow(BASE, -1, 2**64), 2 * BLOCK_BYTES)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse; those for a usual block are computed once per process."""
    if n > 2 * BLOCK_BYTES:
        return _powers(BASE, n), _powers(pow(BASE, -1, 2**64), n)
    return tuple(p[:n] for p in _usual_powers())


class SpanHasher:
    """Hashes of spans of one block of bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.back = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of `width` bytes, by its start."""
        n = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n])


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes | None]:
    """The texts of an Arrow batch as UTF-8 bytes, one at a time."""
    return (t.as_buffer().to_pybytes() if t.is_valid else None for t in batch.column(column).cast(pa.binary()))


def blocks(texts: Iterable[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of at most `limit` bytes (a longer text stands alone).

    Yields the position of the group's first text and the group; a null is an empty text.
    """
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if group and size + len(text) > limit:
            yield first, group
            first, group, size = i, [], 0
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a group of texts, and each text's first word (one more entry at the end).

    Words are maximal runs of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    hashes = SpanHasher(data).spans(starts, ends)
    limits = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, limits)


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its `width`-word shingles.

    A text with fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    words, first = word_hashes(texts)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(len(words) - width + 1, 0)
    full = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        full += words[k : k + n] * factors[k]
    full = mix(full)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(full[a : b - width + 1]))
        elif b > a:
            short = np.sum(words[a:b] * factors[: b - a], dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
