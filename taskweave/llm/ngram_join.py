"""Documents whose sets of word shingles overlap: an exact, size-aware Jaccard self-join.

Equal sets are one node, so copies cost nothing beyond their first pass.

* Small sets are enumerated.  Two sets of s and t shingles reach the threshold
  exactly if they share a subset of a fixed size that s and t determine, so each
  small set is filed under all such subsets, and sets that meet in a file are linked
  without a comparison.
* Large sets are looked up in inverted lists.  A set is listed under its rarest
  shingles only, so many that two similar sets must meet in some list.
* The boundary is the largest size whose subsets are no more than the list entries
  that a look-up is expected to meet, judged by the corpus's own shingle counts.

Comparing all pairs of a list would be quadratic in a group of near copies.  So each
set is first compared with one hub of its lists; the links found merge most groups.
Then a list only has to pair the sets that are still in different groups.  A pair left
out is in one group already, so the groups are exact.

Sets that share a passage or are near copies just below the threshold stay in different
groups and meet in long lists.  A bitmap of each set, in which every shingle flips one bit,
tells them apart inside the join: two bitmaps differ in no more bits than the sets differ in
shingles, so a pair whose bitmaps differ in too many cannot be similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.llm.components import connected_components
from taskweave.llm.hashing import SHINGLE_WORDS, blocks, mix, shingle_sets, texts_of
from taskweave.llm.stored import stored

# Similarity in hundredths: 100 * shared >= PERCENT * all.
PERCENT = 80
# Shingles are counted in this many buckets, in slices of equal length.
BUCKET_BITS = 19
SLICES = 64
# Marks an entry that is a link between two small sets.
LINK = -1
# The size of the bitmap that picks texts to compare, and of the parts that it is gathered in.
WANTED_BITS = 1 << 26
BITMAP_BITS = 1 << 15
# A list of more sets than this is dealt to several tasks.
SETS_IN_TASK = 10_000
# A task hands on its entries when it has so many.  Short texts can have thousands each in a large corpus.
ENTRIES_AT_ONCE = 250_000
# A set's bitmap has 64 bits in each of so many numbers.  It tells sets of up to about 2,200 shingles apart.
FLIPPED = [f"flipped_{i}" for i in range(16)]
# How often groups are merged through hubs before the remaining pairs are compared.
HUB_ROUNDS = 2


def shared_needed(s: int, t: int, percent: int = PERCENT) -> int:
    """The least number of common elements that makes sets of s and t elements similar."""
    return -(-percent * (s + t) // (100 + percent))


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit id of a set, the same for equal sets."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def flipped_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips the bit that its hash names."""
    size = 64 * len(FLIPPED)
    return np.packbits(np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1).view(np.int64)


def _measure(width: int):
    """Each text's set size, node and bitmap; then, per partition, the counts of all its shingles by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            sizes, nodes, bits = [], [], []
            for _, group in blocks(texts_of(batch)):
                sets = shingle_sets(group, width)
                sizes += map(len, sets)
                nodes += (node_of(s) if len(s) else None for s in sets)
                bits += map(flipped_bits, sets)
                counts += np.bincount(_buckets(np.concatenate(sets)), minlength=len(counts))
            none = [None] * len(sizes)
            flipped = np.array(bits, dtype=np.int64).reshape(-1, len(FLIPPED)).T
            yield measured_rows(batch.column("doc_id"), batch.column("text_hash"), sizes, nodes, none, none, *flipped)
        none = [None] * SLICES
        yield measured_rows(none, none, none, none, range(SLICES), [part.tobytes() for part in np.split(counts, SLICES)], *[none] * len(FLIPPED))

    def measured_rows(*columns) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), *[pa.int64()] * len(FLIPPED))
        names = ["doc_id", "text_hash", "n_shingles", "node", "slice", "counts", *FLIPPED]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each slice in a partition."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, part in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            sums[at] = sums.get(at, 0) + np.frombuffer(part.as_buffer(), dtype=np.int64)
    yield pa.record_batch([pa.array(sums.keys(), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["slice", "counts"])


def _shingle_counts(measured: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, summed by bucket: an array of fixed length, whatever the corpus."""
    parts = measured.where("slice is not null").select("slice", "counts").repartition("slice")
    counts = np.zeros((SLICES, (1 << BUCKET_BITS) // SLICES), dtype=np.int64)
    for row in parts.mapInArrow(_added, "slice int, counts binary").collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return counts.ravel()


@lru_cache(maxsize=None)
def _left_out(size: int, partner: int, percent: int) -> np.ndarray:
    """Positions to leave out of a set of `size` for each subset that it may share with one of `partner`."""
    out = size - shared_needed(size, partner, percent)
    return np.array(list(combinations(range(size), out)), dtype=np.int64).reshape(math.comb(size, out), out)


def _partners(size: int, percent: int) -> range:
    """Sizes of the sets that a set of `size` can be similar to."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def size_boundary(counts: np.ndarray, percent: int = PERCENT) -> int:
    """The largest size up to which enumerating a set's subsets costs no more than scanning its lists.

    The length of the list that a random shingle meets is the ratio of the second to
    the first moment of the counts, less what chance meetings in buckets add.
    """
    total = float(counts.sum())
    if not total:
        return 0
    met = max(1.0, (float((counts.astype(float) ** 2).sum()) - total * total / len(counts)) / total)
    size = 0
    while True:
        n = size + 1
        subsets = sum(math.comb(n, n - shared_needed(n, t, percent)) for t in _partners(n, percent))
        if subsets > max(met, n) * (n - -(-percent * n // 100) + 1):
            return size
        size = n


def _subset_keys(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each partner size the smaller size of the two and a key of every subset to share."""
    n = len(shingles)
    for partner in _partners(n, percent):
        subsets = shingles.sum(dtype=np.uint64) - shingles[_left_out(n, partner, percent)].sum(axis=1, dtype=np.uint64)
        yield min(n, partner), mix(subsets + np.uint64(1_000_003 * min(n, partner) + max(n, partner)))


def _entries(counts: np.ndarray, boundary: int, width: int, percent: int):
    """Every set's entries: the subsets of a small set, the rarest shingles of a large one.

    Sets little smaller than the boundary have both, as their partners may lie on either
    side.  `smaller` marks a subset key; `rest` says how many shingles follow in the
    common order, the listed one included.  `part` splits the lists of very frequent
    shingles; it is 0 for all others.
    """
    names = ["key", "node", "n", "rest", "smaller", "part"]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
    splits = np.maximum(counts - 2 * counts.sum() // len(counts), 0) // SETS_IN_TASK

    def of_set(shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        n = len(shingles)
        if n <= boundary:
            for smaller, keys in _subset_keys(shingles, percent):
                yield keys, np.zeros(len(keys), dtype=np.int64), smaller
        if 100 * n >= percent * (boundary + 1):
            listed = n - -(-percent * n // 100) + 1
            order = np.lexsort((shingles, counts[_buckets(shingles)]))[:listed]
            yield shingles[order], n - np.arange(listed), 0

    def handed_on(found: list[tuple]) -> pa.RecordBatch:
        keys, nodes, sizes, rest, smaller = zip(*found)
        lengths = [len(k) for k in keys]
        keys, nodes, smaller = np.concatenate(keys), np.repeat(nodes, lengths), np.repeat(smaller, lengths)
        sizes, split = np.repeat(sizes, lengths), np.where(smaller == 0, splits[_buckets(keys)], 0)
        part = np.where(split > 0, 1 + nodes % (split + 1), 0)
        keys, smaller, part = _met_in_block(keys.view(np.int64), nodes, sizes, smaller, part)
        columns = [keys, nodes, sizes, np.concatenate(rest), smaller, part]
        return pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, group in blocks(texts_of(batch)):
                found, count = [], 0
                for shingles in shingle_sets(group, width):
                    node = node_of(shingles)
                    if not len(shingles) or node in seen:
                        continue
                    seen.add(node)
                    for keys, rest, smaller in of_set(shingles):
                        found.append((keys, node, len(shingles), rest, smaller))
                        count += len(keys)
                    if count >= ENTRIES_AT_ONCE:
                        yield handed_on(found)
                        found, count = [], 0
                if found:
                    yield handed_on(found)

    return run


def _met_in_block(keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, smaller: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, `smaller` and `part` after linking the small sets that already meet among these entries.

    One set stays under each subset key.  The entries of those linked to it become links:
    `smaller` is LINK and the key is the other node.  So few entries of a subset that very
    many sets share are left to shuffle.
    """
    hubs = np.flatnonzero((smaller > 0) & (sizes == smaller))
    if not len(hubs):
        return keys, smaller, part
    known, first = np.unique(keys[hubs], return_index=True)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hub = nodes[hubs[first[at]]]
    met = (smaller > 0) & (known[at] == keys) & (hub != nodes)
    return np.where(met, hub, keys), np.where(met, LINK, smaller), np.where(met, 1, part)


def _shared_lists(entries: DataFrame) -> DataFrame:
    """The entries under keys that several sets have, each once, after a single shuffle.

    Split lists are long, so they stay whole without a look at their other parts.
    """
    own = Window.partitionBy("key", "part").orderBy("node")
    whole = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = entries.withColumns({"low": F.min("node").over(whole), "high": F.max("node").over(whole), "before": F.lag("node").over(own)})
    return seen.where("(part > 0 or low < high) and (before is null or before <> node)").drop("part", "low", "high", "before")


class _Corpus:
    """The texts, and one document for each distinct shingle set."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, width: int) -> None:
        self.texts, self.nodes, self.width = texts, nodes, width

    def sets_of(self, pairs: DataFrame) -> DataFrame:
        """(node, shingles) for the nodes of `pairs(a, b)`, and for few others.

        The wanted documents' ids are hashed into a bitmap of fixed size, so that the texts
        are picked where they are read and never shuffled.
        """
        wanted = pairs.select(F.col("a").alias("node")).unionAll(pairs.select(F.col("b").alias("node"))).distinct()
        slots = wanted.join(self.nodes, "node").select(_slot(F.col("doc_id")).alias("slot"))
        bits = slots.groupBy((F.col("slot") / BITMAP_BITS).cast("int").alias("part")).agg(
            F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits")
        )
        bitmap = np.zeros((WANTED_BITS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
        for row in bits.collect():
            bitmap[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
        picked = self.texts.withColumn("slot", _slot(F.col("doc_id"))).mapInArrow(_picked_sets(bitmap.ravel(), self.width), "node long, shingles array<long>")
        return stored(picked, "shingle_sets")


def _slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(WANTED_BITS))


def _picked_sets(bitmap: np.ndarray, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.asarray(batch.column("slot"))
            picked = batch.filter(pa.array((bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))
            for _, group in blocks(texts_of(picked)):
                sets = [s for s in shingle_sets(group, width) if len(s)]
                yield pa.record_batch([pa.array(map(node_of, sets), pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])

    return run


def _may_reach(percent: int, a: str, b: str) -> Column:
    """Whether two sets that first meet in this list can still share enough: none comes before it in both."""
    return F.expr(f"least({a}.rest, {b}.rest) * {100 + percent} >= {percent} * ({a}.n + {b}.n)")


def _may_be_near(percent: int, a: str, b: str) -> Column:
    """Whether the bitmaps of two sets differ in no more bits than similar sets of these sizes may differ in shingles."""
    differing = " + ".join(f"bit_count({a}.{name} ^ {b}.{name})" for name in FLIPPED)
    return F.expr(f"({differing}) * {100 + percent} <= {100 - percent} * ({a}.n + {b}.n)")


def _similar(pairs: DataFrame, corpus: _Corpus, percent: int) -> DataFrame:
    """Those of `pairs(a, b)` that reach the threshold, by their whole sets."""
    sets = corpus.sets_of(pairs)
    a, b = (sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}")) for end in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    compared = pairs.join(a, "a").join(b, "b").select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return compared.where(f"100 * shared >= {percent} * (total - shared)").select("a", "b").distinct()


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents by links between those whose shingle sets have a Jaccard similarity of `percent` / 100 or more.

    `docs` needs doc_id and text; other columns are ignored.  Returns a row per input row:
    doc_id, n_shingles (distinct shingles) and component_id, the smallest doc_id that
    links lead to, itself included.  Words are split at ASCII white space and A-Z count as
    a-z.  A text with fewer than `width` words has its word sequence as its only shingle;
    a null, empty or blank text has none and is linked with nothing.  Rows that repeat a
    doc_id are judged each by its own text.  A group without any doc_id has a null
    component_id.
    """
    return _groups(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """`similar_groups` with each text's hash and its group's node, which is null without words."""
    measured, nodes, groups = _linked_sets(docs, width, percent)
    groups = stored(groups.join(nodes, "node").select("node", "component", "doc_id"), "groups")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = stored(groups.join(smallest, "component").select("node", "component_id", "component"), "groups")
    alone = nodes.join(linked, "node", "left_anti").select("node", F.col("doc_id").alias("component_id"), F.col("node").alias("component"))
    known = stored(linked.unionAll(alone), "groups")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return measured.join(known, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"), "text_hash", "component")


def _linked_sets(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's (doc_id, text_hash, n_shingles, node), each node's smallest doc_id, and the (node, component) of linked nodes."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    columns = ["doc_id long", "text_hash long", "n_shingles long", "node long", "slice int", "counts binary", *(f"{name} long" for name in FLIPPED)]
    measured = stored(hashed.mapInArrow(_measure(width), ", ".join(columns)), "shingle_sets")
    counts = _shingle_counts(measured)
    boundary = size_boundary(counts, percent)
    measured = measured.where("slice is null").drop("slice", "counts")
    nodes = stored(measured.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *(F.min(name).alias(name) for name in FLIPPED)), "nodes")
    measured = measured.drop(*FLIPPED)

    entries = texts.mapInArrow(_entries(counts, boundary, width, percent), "key long, node long, n int, rest int, smaller int, part int")
    lists = stored(_shared_lists(entries), "lists")
    corpus = _Corpus(texts, nodes, width)
    links = _subset_links(lists)
    for _ in range(HUB_ROUNDS):
        links = links.unionAll(_hub_links(_Lists(lists, connected_components(links)), corpus, percent))
    links = links.unionAll(_links_between_groups(_Lists(lists, connected_components(links)), corpus, percent))
    return measured, nodes, connected_components(links)


def _subset_links(lists: DataFrame) -> DataFrame:
    """Links of small sets: all sets under a subset key are linked to the smallest, if that has the smaller of the key's two sizes."""
    keys = lists.where("smaller > 0")
    hubs = keys.groupBy("key").agg(F.min(F.struct("n", "node")).alias("hub")).where("hub.n is not null")
    met = keys.join(hubs, "key").where("hub.n = smaller and hub.node <> node")
    links = met.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).unionAll(lists.where(f"smaller = {LINK}").select("node", "key"))
    return stored(links.distinct(), "links")


class _Lists:
    """The inverted lists that still hold sets of several groups, and the largest group (`main`) of each."""

    def __init__(self, lists: DataFrame, groups: DataFrame) -> None:
        entries = lists.where("smaller = 0").drop("smaller").join(stored(groups, "groups"), "node", "left")
        entries = entries.withColumn("component", F.coalesce("component", "node"))
        sizes = entries.groupBy("key", "component").agg(F.count("*").alias("size"), F.min(F.struct("node", "n", "rest")).alias("hub"))
        largest = sizes.groupBy("key").agg(F.max(F.struct("size", "component", "hub")).alias("top"), F.count("*").alias("groups"))
        largest = largest.where("groups > 1").select("key", F.col("top.component").alias("main"), F.col("top.hub").alias("hub"))
        self.entries = stored(entries.join(largest, "key"), "lists")


def _hub_links(lists: _Lists, corpus: _Corpus, percent: int) -> DataFrame:
    """Links of sets outside the largest group of a list with one set of that group, the one that they meet most often."""
    met = lists.entries.alias("own").where("component <> main").where(_may_reach(percent, "own", "hub"))
    tries = met.groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).count()
    best = stored(tries.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")), "pairs")
    return stored(_similar(best, corpus, percent), "links")


def _links_between_groups(lists: _Lists, corpus: _Corpus, percent: int) -> DataFrame:
    """All links between sets that are in different groups so far.

    In each list the sets outside its largest group are paired with those of the whole list
    that their bitmaps allow.
    """
    entries = stored(lists.entries.drop("hub").join(corpus.nodes.drop("doc_id"), "node"), "lists")
    others = entries.where("component <> main")
    met = others.alias("x").join(entries.alias("y"), "key").where("x.component <> y.component and (y.component = x.main or x.node < y.node)")
    pairs = met.where(_may_reach(percent, "x", "y") & _may_be_near(percent, "x", "y")).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    return stored(_similar(stored(pairs.distinct(), "pairs"), corpus, percent), "links")


def without_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` without near copies: of each group of `similar_groups` the one with the smallest doc_id.

    Rows that share a doc_id are told apart by their texts, so a different text under the
    same doc_id stays.  Texts without words have no near copies; repeated rows of them leave
    one.  Rows without a doc_id cannot be told apart and all stay.
    """
    groups = _groups(docs, width, percent).where("doc_id is not null")
    row = F.struct("doc_id", "text_hash")
    best = groups.where("component is not null").groupBy("component").agg(F.min(row).alias("row")).select("row.*")
    best = stored(best.unionAll(groups.where("component is null").select("doc_id", "text_hash")).distinct(), "kept")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    kept = rows.join(best, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return kept.select("doc").unionAll(rows.where("doc_id is null").select("doc")).select("doc.*")
