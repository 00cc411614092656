"""Results that are worked out once for each distinct chunk of text and looked up afterwards.

A chunk is what lies between two cuts, and a cut comes before a space that follows another
character.  Tokenizers whose tokens hold spaces only at their start give a text the tokens
of its chunks, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np
import pyarrow as pa

# A space inside or at the end of a run of white space, where tokens depend on the whole run.
SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")
CUT = re.compile(r"(?<=\S)(?= )")
MOST_CHUNKS = 400_000
# Chunks may have so many characters on average; texts without spaces are one chunk each.
CHARACTERS = 32


def space_chunks(text: str) -> list[str]:
    """The chunks of a text, each with the space before it; texts with runs of white space are cut less often."""
    if "\0" in text or SPACE_IN_RUN.search(text):
        return CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class _Places(dict):
    """Numbers each new key in order."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


class ChunkTable:
    """List columns that `compute` gives for new chunks.

    The table starts anew once it holds more than `limit` chunks, or as many characters as
    `limit` usual chunks at most have, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], list[pa.ListArray]], limit: int = MOST_CHUNKS) -> None:
        self.compute, self.limit = compute, limit
        self.places, self.characters = _Places(), 0
        self.columns = compute([])

    def lookup(self, texts: list[list[str]]) -> list[pa.ListArray]:
        """The columns of texts given as chunks: per text the joined lists of its chunks."""
        limits = np.cumsum([0, *map(len, texts)])
        return [joined_lists(column, limits) for column in self.lists(chain.from_iterable(texts))]

    def lists(self, chunks: Iterable[str]) -> list[pa.ListArray]:
        """The columns of chunks, a list for each."""
        if len(self.places) > self.limit or self.characters > CHARACTERS * self.limit:
            self.places, self.characters, self.columns = _Places(), 0, [c[:0] for c in self.columns]
        known = len(self.places)
        rows = pa.array(np.fromiter(map(self.places.__getitem__, chunks), np.int64))
        if len(self.places) > known:
            new = list(islice(self.places, known, None))
            self.characters += sum(map(len, new))
            self.columns = [pa.concat_arrays(c) for c in zip(self.columns, self.compute(new))]
        return [column.take(rows) for column in self.columns]


def joined_lists(lists: pa.ListArray, limits: np.ndarray) -> pa.ListArray:
    """Lists joined in groups; group i holds the lists from `limits[i]` up to `limits[i + 1]`."""
    ends = np.asarray(lists.offsets)
    return pa.ListArray.from_arrays(pa.array(ends[limits] - ends[0], pa.int32()), lists.flatten())


def list_column(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    """Consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values.astype(np.int32)))
