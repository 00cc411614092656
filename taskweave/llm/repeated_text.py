"""Bytes that repeat a passage of an earlier document, found with a family of suffix indexes.

A passage is `length` bytes.  Indexing every suffix of a corpus would take many times its
size, so suffixes are first thinned out.  Any passage holds an anchor: the place whose next
GRAM bytes hash lowest.  Equal passages have equal anchors, so only the surroundings of
anchors that several documents share can repeat, and these are dealt out by anchor.

Each partition then reads its surroundings in the order of doc_id.  A batch's suffixes, cut
at the passage length, are sorted and scanned against those of all batches before it.
These are kept in levels, each at least twice as large as the next: a new batch is a level
of its own, and levels of similar size are merged.  So a suffix is merged only as often as
the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.hashing import SpanHasher, blocks, texts_of
from taskweave.llm.stored import stored

PASSAGE = 50
GRAM = 24


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that have the lowest hash of some `width` consecutive ones."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64)
    lowest = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)


def _find_anchors(length: int):
    width = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = np.asarray(batch.column("doc_id"))
            for first, group in blocks(texts_of(batch)):
                hashes = SpanHasher(np.frombuffer(b"".join(group), dtype=np.uint8)).windows(GRAM)
                limits = np.cumsum([0] + [len(t) for t in group])
                found = [anchors(hashes[a : max(a, b - GRAM + 1)], width) for a, b in zip(limits[:-1], limits[1:])]
                places = np.concatenate(found)
                counts = [len(f) for f in found]
                keys = hashes[places + np.repeat(limits[:-1], counts)] if len(places) else places
                ids = np.repeat(doc_ids[first : first + len(group)], counts)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(ids, pa.int64()), pa.array(places.astype(np.int32))], names=["key", "doc_id", "place"])

    return run


def _surroundings(length: int):
    """The bytes that passages with a shared anchor can cover.

    Of equal surroundings in a partition only the first document's carry their bytes; the later
    ones are known to repeat it, and are dealt by document.
    """
    names = ["key", "doc_id", "version", "start", "end", "bytes"]
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            columns = zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist(), texts_of(batch), batch.column("places"))
            for doc_id, version, text, places in columns:
                for place in np.unique(np.asarray(places.values)).tolist():
                    start, end = max(0, place + GRAM - length), min(len(text), place + length)
                    part = text[start:end]
                    if len(part) < length:
                        continue
                    if seen.setdefault(part, doc_id) < doc_id:
                        if rows and rows[-1][5] is None and rows[-1][1:3] == (doc_id, version) and rows[-1][4] >= start:
                            start = rows.pop()[3]
                        rows.append((doc_id, doc_id, version, start, end, None))
                        continue
                    key = int.from_bytes(blake2b(text[place : place + GRAM], digest_size=8).digest(), "little", signed=True)
                    rows.append((key, doc_id, version, start, end, part))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


class LevelledIndex:
    """Hashes of suffixes and the first document of each, in sorted levels of falling size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Which suffixes start in an earlier document too; documents must come in ascending order."""
        order = np.lexsort((doc_ids, hashes))
        suffixes, documents = hashes[order], doc_ids[order]
        new = np.concatenate([[True], suffixes[1:] != suffixes[:-1]]) if len(order) else np.zeros(0, dtype=bool)
        first = documents[np.flatnonzero(new)]
        known = suffixes[new]
        fresh = np.ones(len(known), dtype=bool)
        for level, of_level in self.levels:
            at = np.minimum(np.searchsorted(level, known), len(level) - 1)
            met = level[at] == known
            first = np.where(met, np.minimum(first, of_level[at]), first)
            fresh &= ~met
        repeated = np.empty(len(order), dtype=bool)
        repeated[order] = first[np.cumsum(new) - 1] < documents
        if fresh.any():
            self._insert(known[fresh], first[fresh])
        return repeated

    def _insert(self, hashes: np.ndarray, doc_ids: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(hashes):
            level, of_level = self.levels.pop()
            hashes, doc_ids = np.concatenate([level, hashes]), np.concatenate([of_level, doc_ids])
            order = np.argsort(hashes, kind="stable")  # merges two sorted runs
            hashes, doc_ids = hashes[order], doc_ids[order]
        self.levels.append((hashes, doc_ids))


def _repeats(length: int):
    """Runs of bytes that repeat an earlier document, from surroundings in the order of doc_id."""
    names = ["doc_id", "version", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LevelledIndex()
        for batch in batches:
            known = pa.compute.is_null(batch.column("bytes"))
            yield batch.filter(known).select(names)
            batch = batch.filter(pa.compute.invert(known))
            parts = list(texts_of(batch, "bytes"))
            counts = np.array([len(p) - length + 1 for p in parts], dtype=np.int64)
            hashes = SpanHasher(np.frombuffer(b"".join(parts), dtype=np.uint8)).windows(length)
            first = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]]).astype(np.int64)
            rows = np.repeat(np.arange(len(parts)), counts)
            offsets = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            doc_ids, starts = np.asarray(batch.column("doc_id")), np.asarray(batch.column("start"))
            found = index.add(hashes[first[rows] + offsets], doc_ids[rows])
            rows, at = rows[found], offsets[found]
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)
            closes = np.append(opens[1:], True) if len(at) else opens
            own = rows[opens]
            columns = [doc_ids[own], np.asarray(batch.column("version"))[own], starts[own] + at[opens], starts[own] + at[closes] + length]
            yield pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=names)

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its runs, and what was removed."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, runs in zip(texts_of(batch), batch.column("runs")):
            data = np.frombuffer(text or b"", dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if runs.is_valid:
                np.add.at(change, np.asarray(runs.values.field("start")), 1)
                np.add.at(change, np.asarray(runs.values.field("end")), -1)
            covered = np.cumsum(change[:-1]) > 0
            kept.append(data[~covered].tobytes())
            removed.append(int(covered.sum()))
            spans.append(int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()))
        yield pa.record_batch([batch.column("doc_id"), batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=["doc_id", "row", "kept", "n_removed", "n_spans"])


def _whole_copies(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, version, size) of texts that an earlier document equals, which need no closer look.

    Documents with several texts are left to the scan.
    """
    sizes = texts.select("doc_id", "version", F.octet_length("text").alias("size"))
    single = sizes.groupBy("doc_id").agg(F.min("version").alias("version"), F.max("version").alias("other"), F.max("size").alias("size"))
    first = sizes.groupBy("version", "size").agg(F.min("doc_id").alias("first"))
    return single.where(f"version = other and size >= {length}").join(first, ["version", "size"]).where("doc_id > first").select("doc_id", "version", "size")


def remove_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """Remove every byte of a `length`-byte string that also starts in a document with a smaller doc_id.

    `docs` needs doc_id and text.  Returns, per input row, doc_id, `row` (the other columns
    as a struct), `kept` (the remaining bytes; they may cut a character), n_removed and
    n_spans (maximal removed runs).  Matches never cross documents and are judged on the
    input, overlaps included.  A null text is empty.  Rows without a doc_id are neither
    earlier nor later than others and stay whole; rows that share a doc_id are one document.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rest = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.struct(F.lit(0).alias("none"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("version"), rest.alias("row"))
    known = texts.where("doc_id is not null and text is not null").select("doc_id", "text", "version")

    places = known.select("doc_id", "text").mapInArrow(_find_anchors(length), "key long, doc_id long, place int")
    shared = places.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = stored(shared.select("key"), "anchors")
    shared_places = stored(places.join(shared, "key").groupBy("doc_id").agg(F.collect_list("place").alias("places")), "anchors")

    copies = stored(_whole_copies(known, length), "copies")
    near = known.join(shared_places.join(copies, "doc_id", "left_anti"), "doc_id").sortWithinPartitions("doc_id")
    near = near.mapInArrow(_surroundings(length), "key long, doc_id long, version long, start int, end int, bytes binary")
    dealt = near.repartition("key").sortWithinPartitions("doc_id")
    found = dealt.mapInArrow(_repeats(length), "doc_id long, version long, start int, end int")
    found = found.unionAll(copies.select("doc_id", "version", F.lit(0).alias("start"), F.col("size").alias("end")))
    runs = stored(found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("runs")), "repeats")
    schema = f"doc_id long, row {texts.schema['row'].dataType.simpleString()}, kept binary, n_removed long, n_spans long"
    return texts.join(runs, ["doc_id", "version"], "left").select("doc_id", "text", "row", "runs").mapInArrow(_without, schema)


def without_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """`docs` with repeated passages cut out of the texts, characters cut in half included.

    A document of which nothing but white space is left goes; all others keep their columns.
    """
    found = remove_repeats(docs, length).where("n_removed = 0 or trim(cast(kept as string)) <> ''")
    valid = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, valid).otherwise(F.col("kept").cast("string"))
    columns = {"doc_id": F.col("doc_id"), "text": text}
    return found.select(*(columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
