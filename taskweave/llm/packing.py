"""Documents packed into training sequences of a fixed length: best fit under conflicts.

A sequence (bin) should mix its content, so it takes at most one document of a cluster of
near copies, and of each source at most SHARE times what an even mix would hold: one
document of a small source, several of one that makes up much of the corpus.  Bins are
kept in the order of their free space and carry a bitmap of their sources, with as many
bits for each as it may have documents, and one of their clusters.  A document goes to the
tightest bin that holds it and has a free bit for it; the search moves on to the next
larger bin until one is found, and opens a new bin if there is none.

Partitions are packed on their own.  They take documents in turn, whatever their source,
so that none is larger than DOCS_PER_PARTITION or fed by one source.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from taskweave.llm.hashing import blocks, shingle_sets, texts_of
from taskweave.llm.ngram_join import node_of
from taskweave.llm.signatures import band_keys, clusters
from taskweave.llm.stored import stored

CAPACITY = 2048
DOCS_PER_PARTITION = 10_000
# How far a sequence may exceed a source's even share.
SHARE = 2
# Different clusters can share a bit; that only moves the search on.
CLUSTER_BITS = 1024


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def token_encoding(definition: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer's JSON definition, whose ids follow the order of its merges."""
    parsed = json.loads(definition)
    special = {t["content"] for t in parsed["added_tokens"]}
    byte = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def measure(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id, source, n_tokens (with the token that ends a document) and cluster.

    Near copies share a cluster (see `signatures`); it is null without words.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(token_encoding(definition).encode_ordinary(t.as_py() or "")) + 1 for t in batch.column("text")]
            signed = [(node_of(s), band_keys(s)) if len(s) else (None, None) for _, group in blocks(texts_of(batch)) for s in shingle_sets(group)]
            nodes, bands = zip(*signed) if signed else ((), ())
            columns = [batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "source", "n_tokens", "node", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    measured = stored(rows.mapInArrow(run, "doc_id long, source string, n_tokens long, node long, bands array<long>"), "signatures")
    return measured.join(clusters(measured), "node", "left").select("doc_id", "source", "n_tokens", F.coalesce("component", "node").alias("cluster"))


def source_bits(sources: list[int | None], tokens: int, capacity: int) -> dict[int | None, int]:
    """For each source a mask of its own bits, one for each document that a sequence may take of it."""
    masks, used = {None: 0}, 0
    for source, count in Counter(s for s in sources if s is not None).items():
        allowed = max(1, -(-SHARE * count * capacity // tokens))
        masks[source] = ((1 << allowed) - 1) << used
        used += allowed
    return masks


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The bin of each piece (size, mask of its source's bits, cluster bit), longest pieces first."""
    bins: list[int] = [0] * len(pieces)
    free: list[tuple[int, int]] = []  # free space and number of each open bin, in order
    taken: list[tuple[int, int]] = []  # source and cluster bits of each bin
    smallest = min((size for size, _, _ in pieces), default=0)

    def conflicts(number: int, source: int, cluster: int) -> bool:
        return bool(source and not source & ~taken[number][0] or taken[number][1] & cluster)

    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        size, source, cluster = pieces[i]
        at = bisect_left(free, (size, -1))
        while at < len(free) and conflicts(free[at][1], source, cluster):
            at += 1
        space, number = free.pop(at) if at < len(free) else (capacity, len(taken))
        if number == len(taken):
            taken.append((0, 0))
        left = source & ~taken[number][0]
        taken[number] = (taken[number][0] | left & -left, taken[number][1] | cluster)
        bins[i] = number
        if space - size >= smallest:
            insort(free, (space - size, number))
    return bins


def _packed(capacity: int):
    names = ["sequence_id", "doc_id", "start", "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source_hash", "n_tokens", "cluster")))]
        masks = source_bits([source for _, source, _, _ in rows], sum(size % capacity for _, _, size, _ in rows) or 1, capacity)
        pieces, places, full = [], [], []
        for doc_id, source, size, cluster in rows:
            whole = size // capacity
            full += ((doc_id, k * capacity, capacity) for k in range(whole))
            if size % capacity:
                pieces.append((size % capacity, masks[source], 0 if cluster is None else 1 << cluster % CLUSTER_BITS))
                places.append((doc_id, whole * capacity, size % capacity))
        bins = best_fit(pieces, capacity)
        first = TaskContext.get().partitionId() << 40
        after = max(bins, default=-1) + 1
        numbered = [(first + b, *place) for b, place in zip(bins, places)] + [(first + after + k, *place) for k, place in enumerate(full)]
        columns = zip(*numbered) if numbered else [[]] * 4
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def pack(measured: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place the documents of `measured(doc_id, source, n_tokens, cluster)` in sequences of `capacity` tokens.

    Returns sequence_id, doc_id, start (the piece's first token in its document) and
    n_tokens.  A document longer than a sequence fills whole sequences of its own; the
    rest of it is packed with others.  Every token is placed once.  Documents without a
    source or cluster conflict with none; repeated rows are packed each.
    """
    measured = stored(measured.select("doc_id", F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("source_hash"), "n_tokens", "cluster"), "measured")
    partitions = max(1, -(-measured.count() // DOCS_PER_PARTITION))
    return measured.repartition(partitions).mapInArrow(_packed(capacity), "sequence_id long, doc_id long, start long, n_tokens long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """Measure and pack `docs(doc_id, source, text)`; a null or empty text has its end token only."""
    return pack(measure(docs, tokenizer_path), capacity)
