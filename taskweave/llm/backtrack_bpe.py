"""Exact byte-level BPE by backtracking over the longest matches.

BPE gives a word the one sequence of tokens in which each token encodes to itself and no
merge joins parts of two neighbours.  An Aho-Corasick automaton over the reversed tokens
finds the longest token that starts at each byte.  From the start of a word the longest
token is tried first and then its shorter prefixes; a token stays if the pair table says
that it can follow the one before it, and a place from which no token leads on is never
tried again.  So the time is linear in the length of the word.  All words of a batch go
through these steps side by side, as arrays.

Decoding joins entries of an offset table, the bytes of all tokens in a row.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from taskweave.llm.chunk_table import ChunkTable, joined_lists, list_column, space_chunks

NEVER = 1 << 40
PAIR_SLOTS = 1 << 20
# Texts are encoded in groups of this many characters.
GROUP_CHARACTERS = 2_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class MergeTable:
    """The tokens of a vocabulary, how each is merged, and which of them can be neighbours."""

    def __init__(self, tokens: list[bytes], merges: list[tuple[int, int, int]]) -> None:
        """`merges` has the left part, the right part and the result of each merge, first to last."""
        n = len(tokens)
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        left, right, made = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        self.left, self.right, self.rank = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, -1, dtype=np.int64)
        self.left[made], self.right[made], self.rank[made] = left, right, np.arange(len(made))
        order = np.argsort(left * n + right)
        self.n, self.pair_keys, self.pair_ranks = n, (left * n + right)[order], order
        self.known_pairs = np.full(PAIR_SLOTS, -1, dtype=np.int64)  # 2 * pair + answer

        whole = np.ones(n, dtype=bool)
        whole[made] = self._apart(left, right, self.rank[made])
        while not np.array_equal(whole[made], whole[made] & whole[left] & whole[right]):
            whole[made] &= whole[left] & whole[right]
        of = {t: i for i, t in enumerate(tokens) if whole[i]}
        self.shorter = np.full(n, -1, dtype=np.int64)
        self.automaton = ahocorasick.Automaton()
        for token, i in of.items():
            self.shorter[i] = next((of[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in of), -1)
            if len(token) > 1:
                self.automaton.add_word(token[::-1].decode("latin-1"), i)
        self.automaton.make_automaton()
        self.single = np.array([of[bytes([b])] for b in range(256)] + [-1], dtype=np.int64)  # a separator starts no token

    def _merge_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.n + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER) if len(self.pair_keys) else np.full(len(a), NEVER)

    def _apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether no merge earlier than `before` joins a part of token a with a part of the token b behind it.

        Goes back in time from the whole tokens: of the two parts that touch, the one merged
        later is split, and a merge of those two counts if its turn came while both existed.
        Of equal merges the leftmost is done first.
        """
        apart, rows = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(rows):
            joined = self._merge_ranks(a, b) < before
            apart[rows[joined]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            split_a = rank_a > rank_b
            before = np.where(split_a, rank_a, rank_b + 1)
            a, b = np.where(split_a, self.right[a], a), np.where(split_a, b, self.left[b])
            on = ~joined & (before > 0)
            a, b, before, rows = a[on], b[on], before[on], rows[on]
        return apart

    def can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether b can stand behind a; answers are kept in a table with a slot for each hash of a pair."""
        keys = a * self.n + b
        slots = (keys * 0x9E3779B1) >> 13 & (PAIR_SLOTS - 1)
        found = self.known_pairs[slots]
        new = np.flatnonzero(found >> 1 != keys)
        if len(new):
            answers = self._apart(a[new], b[new], np.full(len(new), NEVER))
            found[new] = keys[new] * 2 + answers
            self.known_pairs[slots[new]] = found[new]
        return (found & 1).astype(bool)

    def _longest_tokens(self, text: str) -> np.ndarray:
        """The longest token that starts at each character (byte) of `text`; -1 at separators."""
        matches = np.fromiter(chain.from_iterable(self.automaton.iter(text[::-1])), dtype=np.int64).reshape(-1, 2)[::-1]
        longest = self.single[np.frombuffer(text.encode("utf-16-le"), dtype="<u2")]
        longest[len(text) - 1 - matches[:, 0]] = matches[:, 1]  # of several the last one written counts, the longest
        return longest

    def encode(self, words: list[bytes]) -> pa.ListArray:
        """The tokens of each word."""
        if not any(words):
            return list_column(np.zeros(0), [0] * len(words))
        longest = self._longest_tokens("Ā".join([w.decode("latin-1") for w in words]) + "Ā")
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        before = np.full(len(longest), -1, dtype=np.int64)  # the token that ends at each place
        dead = np.zeros(len(longest), dtype=bool)
        rows = np.flatnonzero(lengths)
        at, end = starts[rows], (starts + lengths)[rows]
        last, token = np.full(len(rows), -1), longest[at]
        while len(at):
            stuck = token < 0
            if stuck.any():
                dead[at[stuck]] = True
                token[stuck] = self.shorter[last[stuck]]
                at[stuck] -= self.sizes[last[stuck]]
                last[stuck] = before[at[stuck]]
            to = at + self.sizes[token]
            fits = (token >= 0) & ~dead[np.minimum(to, len(dead) - 1)]
            check = np.flatnonzero(fits & (last >= 0))
            fits[check] = self.can_follow(last[check], token[check])
            before[to[fits]] = token[fits]
            at, last = np.where(fits, to, at), np.where(fits, token, last)
            token = np.where(fits, longest[at], np.where(token < 0, token, self.shorter[token]))
            on = at < end
            at, end, last, token = at[on], end[on], last[on], token[on]
        return self._paths(before, starts, lengths)

    def _paths(self, before: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """The tokens that lead from the end of each word back to its start."""
        chosen = np.full(len(before), -1, dtype=np.int64)  # the token that starts at each place
        at = (starts + lengths)[lengths > 0]
        while len(at):
            token = before[at]
            at = at - self.sizes[token]
            chosen[at] = token
            at = at[before[at] >= 0]
        found = np.flatnonzero(chosen >= 0)
        limits = np.searchsorted(found, np.append(starts, len(before)))
        return list_column(chosen[found], np.diff(limits))


class BacktrackingEncoder:
    """Texts to the ids of a tokenizer, given as its definition in JSON, and back to texts."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"]
        plain = all(not t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model["type"] != "BPE" or parts["normalizer"] or split != split | {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True} or not plain:
            raise ValueError("only byte-level BPE without normalizer, prefix space or context-dependent added tokens is supported")
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocab = model["vocab"]
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        tokens = [b""] * (1 + max([*vocab.values(), *added.values()]))
        for name, i in vocab.items():
            tokens[i] = bytes(map(byte_of.__getitem__, name))
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        if len({m[2] for m in merges}) < len(merges):
            raise ValueError("a token with more than one merge")
        self.table = MergeTable(tokens, merges)
        for name, i in added.items():
            tokens[i] = name.encode()
        self.added = added
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.offset_table = pa.array(tokens, pa.large_binary())
        self.words = ChunkTable(lambda words: [self.table.encode([w.encode() for w in words])])
        self.chunks = ChunkTable(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[pa.ListArray]:
        """The ids of chunks, cut into words by the split pattern; an added token is a chunk of its own."""
        return self.words.lookup([_WORDS.findall(c) for c in chunks])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text; added tokens in it stand for themselves."""
        if self.special is None or not any(map(self.special.search, texts)):
            return self.chunks.lookup([space_chunks(t) for t in texts])[0]
        parts = [self.special.split(t) for t in texts]  # text and added token in turn
        ids = self.chunks.lookup([space_chunks(p) for between in parts for p in between[::2]])[0]
        special = list_column(np.array([self.added[p] for between in parts for p in between[1::2]]), [1] * sum(len(p) // 2 for p in parts))
        turns = np.concatenate([np.arange(len(p)) % 2 for p in parts])
        order = np.where(turns == 0, np.cumsum(turns == 0) - 1, len(ids) + np.cumsum(turns) - 1)
        return joined_lists(pa.concat_arrays([ids, special]).take(pa.array(order)), np.cumsum([0, *map(len, parts)]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD."""
        joined = self.offset_table.take(ids.flatten())
        limits = np.asarray(ids.offsets) - ids.offsets[0].as_py()
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int64)[: len(joined) + 1]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[limits].tobytes()), joined.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.string())


_WORDS = regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=2)
def encoder(definition: str) -> BacktrackingEncoder:
    """The process's encoder for a tokenizer's JSON definition."""
    return BacktrackingEncoder(definition)


def text_groups(texts: pa.Array, limit: int = GROUP_CHARACTERS) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about `limit` characters, with the place of each group's first; a null is an empty text."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= limit:
            yield first, group
            first, group, size = i + 1, [], 0
    if group:
        yield first, group


def read_definition(path: str | None = None) -> str:
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id and `ids`, the token ids of the text, a row for each row of `docs`.

    A null or empty text has no ids.  Rows without a doc_id and rows that repeat one are
    encoded like all others; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, group in text_groups(batch.column("text")):
                ids = encoder(definition).encode(group)
                yield pa.record_batch([batch.column("doc_id")[first : first + len(group)], ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of `encode` with `text`, what their ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, encoder(definition).decode(batch.column("ids"))], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Per document the number of its tokens, and SHA-256 digests of its ids (decimal, joined by commas) and of the text decoded from them."""
    definition = read_definition(tokenizer_path)
    return decode(encode(docs, definition), definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
