"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE of the tokenizers library, B a sentencepiece model with byte
fallback.  Both report where a token lies in the text, but only roughly: a token that holds
part of a character is given the whole of it (A), or nothing until the character is complete
(B).  These spans are kept where they fit the token's bytes; between them the decoded bytes
tell where each token ends.  Places where tokens of both end cut the text into groups.

How often an id of A meets an id of B in a corpus shows which tokens correspond.  Documents are
dealt with in blocks: pairs are added up over blocks, not over links, and the sums return to a
block once for each of its pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taskweave.llm.backtrack_bpe import text_groups
from taskweave.llm.byte_bpe import byte_characters
from taskweave.llm.chunk_table import CUT, ChunkTable, list_column, space_chunks
from taskweave.llm.stored import stored

SPACE = "▁"  # stands for a space in the pieces of B
# New chunks are encoded in one text of about this many characters.
JOINED_CHARACTERS = 20_000
# What a task keeps in memory: the characters of one block, and the chunks whose tokens are known.
BLOCK_CHARACTERS = 1_000_000
KNOWN_CHUNKS = 600_000
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "block long, places array<int>, times array<int>, held array<struct<a: int, b: int, docs: int>>"
)
HELPERS = ["block", "places", "times", "held"]


def default_tokenizers() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def read_tokenizers(path_a: str | None = None, path_b: str | None = None) -> tuple[bytes, bytes]:
    """The files of both tokenizers, to be sent along with a job."""
    contents = []
    for path, default in zip((path_a, path_b), default_tokenizers()):
        with open(path or default, "rb") as file:
            contents.append(file.read())
    return tuple(contents)


def refined_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from rough spans and the number of bytes that each token holds.

    A span that is as long as the token's bytes is right; the tokens after it are measured
    from its end up to the next such span.
    """
    total = np.cumsum(sizes)
    right = np.where(ends - starts == sizes, np.arange(len(sizes)), -1)
    last = np.maximum.accumulate(right)
    return total + np.where(last >= 0, (ends - total)[last], 0)


def word_chunks(text: str) -> list[str]:
    """The chunks of a text for both tokenizers; B joins neighbouring spaces to one token, so these stay together."""
    return CUT.split(text) if "  " in text else space_chunks(text)


class Aligner:
    """The tokens of both tokenizers for texts, with the number of bytes that each covers."""

    def __init__(self, file_a: bytes, file_b: bytes) -> None:
        self.a = Tokenizer.from_str(file_a.decode())
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=file_b)
        byte_of = {c: bytes([b]) for b, c in enumerate(byte_characters())}
        names = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.bytes_a = [b"".join([byte_of.get(c, c.encode()) for c in name or ""]) for name in names]
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError("pieces with a space behind another character are not supported")
            self.bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode())
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.chunks = ChunkTable(self._encode_chunks, KNOWN_CHUNKS)

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of the tokens of a text that starts with a space; none if they stand for other bytes."""
        found = self.a.encode(text, add_special_tokens=False)
        ids_a, spans = np.array(found.ids), np.array(found.offsets)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each character
        ends_a = refined_ends(place[spans[:, 0]], place[spans[:, 1]], self.sizes_a[ids_a])
        pieces = [(p.id, p.begin, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces]
        ids_b, begins, ends = np.array(pieces or [(self.b.piece_to_id(SPACE), 0, 0)]).T  # an empty rest hides the space before it
        begins, ends = begins + 1, ends + 1  # the tokenizer adds the first space itself
        begins[0] = 0
        ends_b = refined_ends(begins, ends, self.sizes_b[ids_b])
        for ids, tokens in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            if b"".join([tokens[i] for i in ids]) != data.tobytes():
                return None
        return ids_a, ends_a, ids_b, ends_b

    def _encode_chunks(self, chunks: list[str]) -> list[pa.ListArray]:
        """Ids and sizes of both tokenizers' tokens for each chunk, and a mark on chunks that are not rendered truly."""
        groups, size = [[]], 0
        for chunk in chunks:
            # White space at a chunk's end would run on into the next one.
            alone = not chunk or chunk[-1].isspace() or SPACE in chunk
            if groups[-1] and (alone or size >= JOINED_CHARACTERS):
                groups.append([])
                size = 0
            groups[-1].append(chunk)
            size = JOINED_CHARACTERS if alone else size + len(chunk)
        parts = [part for group in groups for part in self._encode_group(group)]
        columns = []
        for k in (0, 1):
            ids, sizes, counts = ([p[3 * k + i] for p in parts] for i in range(3))
            counts = np.concatenate([np.zeros(0, np.int64), *counts])
            columns += [list_column(np.concatenate([np.zeros(0), *values]), counts) for values in (ids, sizes)]
        untrue = np.concatenate([np.zeros(0, np.int64), *(p[6] for p in parts)])
        return [*columns, list_column(np.ones(untrue.sum()), untrue)]

    def _encode_group(self, chunks: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
        if not "".join(chunks):
            none, nothing = np.zeros(0, np.int64), np.zeros(len(chunks), np.int64)
            yield none, none, nothing, none, none, nothing, nothing
            return
        found = self._tokens("".join(chunks))
        if found is None and len(chunks) > 1:
            for chunk in chunks:
                yield from self._encode_group([chunk])
            return
        if found is None:
            none, nothing = np.zeros(0, np.int64), np.zeros(1, np.int64)
            yield none, none, nothing, none, none, nothing, np.ones(1, np.int64)
            return
        limits, columns = np.cumsum([len(c.encode()) for c in chunks]), []
        for ids, ends in (found[:2], found[2:]):
            columns += [ids, np.diff(ends, prepend=0), np.diff(np.searchsorted(ends, limits, side="right"), prepend=0)]
        yield *columns, np.zeros(len(chunks), np.int64)

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """a, a_bytes, b and b_bytes of each text; all are empty for a text that is empty or not rendered truly."""
        *columns, untrue = self.chunks.lookup([word_chunks(" " + t) if t else [] for t in texts])
        bad = np.flatnonzero(np.diff(np.asarray(untrue.offsets)))
        if len(bad):
            rows = np.arange(len(texts))
            rows[bad] = len(texts)  # an empty list behind the others
            columns = [pa.concat_arrays([c, list_column(np.zeros(0), [0])]).take(pa.array(rows)) for c in columns]
        return columns


@lru_cache(maxsize=1)
def aligner(files: tuple[bytes, bytes]) -> Aligner:
    return Aligner(*files)


class Links:
    """All pairs of an A token and a B token that share bytes, over a group of texts."""

    def __init__(self, lists: list[pa.ListArray]) -> None:
        """`lists` has a, a_bytes, b and b_bytes of each text."""
        self.a, sizes_a, self.b, sizes_b = (np.asarray(c.flatten()).astype(np.int64) for c in lists)
        self.limits_a, self.limits_b = (np.asarray(c.offsets).astype(np.int64) - c.offsets[0].as_py() for c in (lists[0], lists[2]))
        # Both tokenizations of a text have the same bytes, so all rows can stand on one line.
        self.ends_a, self.ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        first = np.searchsorted(self.ends_b, self.ends_a - sizes_a, side="right")
        behind = np.searchsorted(self.ends_b - sizes_b, self.ends_a, side="left")
        self.counts = behind - first  # of each A token
        self.links = np.concatenate([[0], np.cumsum(self.counts)])
        self.of_a = np.repeat(np.arange(len(self.a)), self.counts)
        of_b = np.arange(len(self.of_a)) - np.repeat(self.links[:-1] - first, self.counts)
        self.pairs = (self.a[self.of_a] << 32) | self.b[of_b]
        self.limits = self.links[self.limits_a]  # of the links of each row

    def held(self) -> tuple[pa.StructArray, pa.ListArray, pa.ListArray]:
        """The distinct pairs of a and b with the number of rows (`docs`) that hold each; per row the places of its pairs among them, and how many links each has there."""
        pairs, places = np.unique(self.pairs, return_inverse=True)
        rows = np.repeat(np.arange(len(self.limits) - 1), np.diff(self.limits))
        cells, times = np.unique(rows * np.int64(len(pairs)) + places, return_counts=True)
        rows, places = np.divmod(cells, max(len(pairs), 1))
        columns = (pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(places, minlength=len(pairs)))
        held = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], names=["a", "b", "docs"])
        sizes = np.bincount(rows, minlength=len(self.limits) - 1)
        return held, list_column(places, sizes), list_column(times, sizes)

    def groups(self) -> tuple[np.ndarray, pa.Array]:
        """The number of groups of each row, and the groups as text: `a1,a2|b1;a3|b2,b3`."""
        cuts_a = np.isin(self.ends_a, self.ends_b, assume_unique=True)
        cuts_b = np.isin(self.ends_b, self.ends_a, assume_unique=True)
        group_a, group_b = (np.cumsum(c) - c for c in (cuts_a, cuts_b))
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        before_a, before_b = np.cumsum(size_a), np.cumsum(size_b) - size_b
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        order[np.arange(len(self.a)) + before_b[group_a]] = self.a * 3 + cuts_a
        order[np.arange(len(self.b)) + before_a[group_b]] = self.b * 3 + 2 * cuts_b
        parts = _id_texts(int(max(self.a.max(initial=0), self.b.max(initial=0))) + 1).take(pa.array(order))
        ends = np.frombuffer(parts.buffers()[1], dtype=np.int64)[: len(parts) + 1][self.limits_a + self.limits_b]
        data = parts.buffers()[2].to_pybytes() if len(order) else b""
        texts = [data[x : max(x, y - 1)].decode() for x, y in zip(ends[:-1], ends[1:])]
        return np.diff(np.concatenate([[0], np.cumsum(cuts_a)])[self.limits_a]), pa.array(texts, pa.string())


@lru_cache(maxsize=4)
def _id_texts(n: int) -> pa.Array:
    """Each id below n followed by a comma, a bar and a semicolon."""
    return pa.array([f"{i}{sign}" for i in range(n) for sign in ",|;"], pa.large_string())


def align_tokens(docs: DataFrame, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """The groups of tokens that cover the same bytes of a space and each text.

    Per row of `docs`: doc_id, the numbers of A tokens, B tokens, groups and links (pairs of an
    A token and a B token that share bytes), and `groups`, the ids as `a1,a2|b1;a3|b2,b3`.  Null
    and empty texts, and texts whose tokens stand for other bytes, have zeros and an empty
    `groups`.  Other columns are ignored.  The columns behind `groups` are for `score_links`:
    the block of rows, in its first row the pairs of ids linked in it, and in each row
    the places of its pairs among these and how many links each has.
    """
    files = read_tokenizers(path_a, path_b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in text_groups(batch.column("text"), BLOCK_CHARACTERS):
                links = Links(aligner(files).encode(texts))
                held, places, times = links.held()
                n_groups, groups = links.groups()
                numbers = [np.diff(links.limits_a), np.diff(links.limits_b), n_groups, np.diff(links.limits)]
                held = pa.ListArray.from_arrays(pa.array([0] + [len(held)] * len(texts), pa.int32()), held)
                columns = [batch.column("doc_id")[first : first + len(texts)], *map(pa.array, numbers), groups, pa.array([block] * len(texts)), places, times, held]
                yield pa.record_batch(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", *HELPERS])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each block and place of a pair in it: `docs`, how many documents of the corpus hold the pair, and `best`, whether no other id of B meets this id of A in more."""
    held = aligned.select("block", F.posexplode("held").alias("place", "pair")).select("block", "place", "pair.*")
    counted = stored(held.withColumn("docs", F.sum("docs").over(Window.partitionBy("a", "b"))), "pair_counts")
    highest = counted.groupBy("a").agg(F.max("docs").alias("most"))  # at most a row for each id of A's vocabulary
    return counted.join(F.broadcast(highest), "a").select("block", "place", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _score_block(aligned: pa.Table, counts: pa.Table) -> pa.Table:
    order = np.argsort(np.asarray(counts.column("place")))
    places, times = (aligned.column(name).combine_chunks() for name in ("places", "times"))
    limits = np.asarray(places.offsets) - places.offsets[0].as_py()
    for name, column in (("n_best", "best"), ("count_sum", "docs")):
        values = np.asarray(counts.column(column)).astype(np.int64)[order][np.asarray(places.flatten())] * np.asarray(times.flatten())
        aligned = aligned.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[limits])))
    return aligned.drop_columns(["block", "places", "times"])


def score_links(aligned: DataFrame) -> DataFrame:
    """Rows of `align_tokens` with how usual their links are in the whole table.

    A link's count is the number of documents (rows) in which its two ids are linked.  n_best
    has the links whose count no other link of the same A id exceeds, and count_sum the sum of
    the counts.  `aligned` is read twice, so it should be a written table; it may lack columns
    or have more.
    """
    schema = aligned.drop(*HELPERS).schema.add("n_best", "long").add("count_sum", "long")
    return aligned.drop("held").groupBy("block").cogroup(pair_counts(aligned).groupBy("block")).applyInArrow(_score_block, schema)


def alignment_digests(docs: DataFrame) -> DataFrame:
    """The numbers of `align_tokens` and `score_links`, and a SHA-256 digest of the groups, which is empty where there are no tokens."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(stored(align_tokens(docs).withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
