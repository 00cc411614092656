"""Encoding texts with the tokenizers library, each distinct chunk once.

No token of the supported vocabularies spans a place where a space or line break
follows another character.  So a text is cut there and the ids of its chunks are
joined; words repeat so often that most chunks are known already.  Punctuation at the end
of a word is a chunk of its own, so that a word is encoded once whatever follows it.  Texts with
other white space (tabs, no-break spaces) are encoded as one chunk, because the split
rules look at whole runs of white space.

New chunks are encoded many at a time, as one text in which a mark follows each chunk,
because a call for every chunk takes far longer than the chunk itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from taskweave.llm.chunk_table import ChunkTable, joined_lists, list_column

CUT = "\0"
# Punctuation that ends a chunk.  Only after Latin letters and digits, because other letters
# may become a letter and a mark, which would belong to the punctuation.
LAST_PUNCTUATION = r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([,.;:!?]+)\z"
OTHER_SPACE = re.compile(r"[^\S \n]|\0")
# A control character that ends a chunk in a text of many, and the chunks that can stand in such a text.
MARK = " \x01"
MARKED = re.compile(r"[ \n]+[^\s\x01]+")
BATCH = 1_000
KNOWN_CHUNKS = 1_000_000
# New chunks are encoded for texts of this many characters at a time.
GROUP_CHARACTERS = 4_000_000


@lru_cache(maxsize=2)
def encoder(definition: str) -> "ChunkEncoder":
    """The process's encoder for a tokenizer's JSON definition.

    It keeps to one thread unless the environment says otherwise, as a Spark task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(Tokenizer.from_str(definition))


class ChunkEncoder:
    """Texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        # A vocabulary without the control character cannot express the mark.
        self.mark = self._ids(MARK) if len(self._ids(MARK.strip(" "))) else None
        self.table = ChunkTable(self._new_ids, KNOWN_CHUNKS)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _new_ids(self, chunks: list[str]) -> list[pa.ListArray]:
        alone = [i for i, c in enumerate(chunks) if self.mark is None or not MARKED.fullmatch(c)]
        apart = [self._ids(chunks[i]) for i in alone]
        places = np.arange(len(chunks))
        places[alone] = len(chunks) + np.arange(len(alone))
        lists = [self._marked_ids(chunks, set(alone)), list_column(np.concatenate([np.zeros(0, "<u4"), *apart]), [len(a) for a in apart])]
        return [pa.concat_arrays(lists).take(pa.array(places))]

    def _marked_ids(self, chunks: list[str], left_out: set[int]) -> pa.ListArray:
        """The ids of chunks that are encoded many at a time; those left out have none."""
        if len(left_out) == len(chunks):
            return list_column(np.zeros(0, "<u4"), [0] * len(chunks))
        marked = ["" if i in left_out else c for i, c in enumerate(chunks)]
        ids = np.concatenate([self._ids(MARK.join(marked[at : at + BATCH]) + MARK) for at in range(0, len(marked), BATCH)])
        ends = np.flatnonzero(ids == self.mark[-1]) + 1
        own = np.ones(len(ids), dtype=bool)
        for k in range(len(self.mark)):
            own[ends - 1 - k] = False
        return list_column(ids[own], np.diff(ends, prepend=0) - len(self.mark))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null is an empty text."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(text or "")
            if size >= GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, group: list[str]) -> Iterator[bytes]:
        chunks = space_chunks(group)
        met = chunks.flatten().dictionary_encode()
        words = word_chunks(met.dictionary)
        ids = joined_lists(self.table.lists(words.flatten().to_pylist())[0], np.asarray(words.offsets))
        joined = joined_lists(ids.take(met.indices), np.asarray(chunks.offsets))
        data, limits = np.asarray(joined.values).tobytes(), (4 * np.asarray(joined.offsets, dtype=np.int64)).tolist()
        return (data[a:b] for a, b in zip(limits[:-1], limits[1:]))


def space_chunks(texts: list[str]) -> pa.ListArray:
    """Each text cut where a space or line break follows another character."""
    column = cut = pa.array(texts, pa.string())
    for space in " \n":
        cut = pc.replace_substring(cut, space, CUT + space)
    for space in " \n":
        cut = pc.replace_substring(cut, space + CUT, space)
    return _split(column, cut, pa.array([OTHER_SPACE.search(t) is not None for t in texts], pa.bool_()))


def word_chunks(chunks: pa.StringArray) -> pa.ListArray:
    """Each chunk without its last punctuation, and that punctuation."""
    return _split(chunks, pc.replace_substring_regex(chunks, LAST_PUNCTUATION, rf"\1{CUT}\2"), pc.match_substring(chunks, CUT))


def _split(texts: pa.StringArray, cut: pa.StringArray, whole: pa.BooleanArray) -> pa.ListArray:
    """The parts of `cut`, or the text itself where it has to stay whole."""
    parts = pc.split_pattern(cut, CUT)
    if not pc.any(whole).as_py():
        return parts
    return pc.if_else(whole, pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts), parts)
