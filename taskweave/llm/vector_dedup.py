"""Near-duplicate embeddings through neighbour descent.

Equal vectors are one node.  Random projections give every node its first neighbours: nodes
are sorted by the signs of a few projections and compared with those next to them.  Then
the lists are refined: the neighbours of a node's neighbours are compared with it, and the
nearest stay, until a round finds hardly any new link.

A list that is full of links may miss some.  Links connect groups, and the members of a
group are compared block by block, which makes the links within groups exact.  Links that
lead out of a group are lost if both ends have nearer neighbours enough, so nodes with full
lists are searched again for neighbours outside their group, until no group grows.  Then
some nodes are compared with all others.  A link that only this finds joins its groups, and
the search goes on, over all nodes if the recall is below the one asked for.  It ends when
the comparison finds no link between groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.llm.components import connected_components
from taskweave.llm.hashing import mix
from taskweave.llm.stored import stored
from taskweave.llm.vectors import matrix_of, usable_vectors

THRESHOLD = 0.9
NEIGHBOURS = 8
PROJECTIONS = 12  # orders in which nodes are compared with those next to them
SIGNS = 12
NEXT_TO = 256
ROUNDS = 6
GROUP_BLOCK = 256
AUDITED = 256
RECALL = 0.999
# Neighbours less similar than this lead to no link.
USEFUL = 0.6
PAIRS = "node long, other long, similarity double"


def _pairs(nodes, others, similarity) -> pa.RecordBatch:
    return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(others, pa.int64()), pa.array(similarity, pa.float64())], names=["node", "other", "similarity"])


def _placed(seed: int, mixed: bool):
    """Every node once per order, with its place there: the signs of some projections, then one more projection.

    If `mixed`, nodes of the same signs are shuffled instead, so that a dense group does not
    only lie next to itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, nodes = matrix_of(batch.column("unit")), np.asarray(batch.column("node")).view(np.uint64)
            for order in range(PROJECTIONS):
                directions = np.random.default_rng([seed, order]).normal(size=(units.shape[1], SIGNS + 1))
                projected = units @ directions
                signs = (projected[:, :SIGNS] > 0) @ (1 << np.arange(SIGNS)[::-1])
                within = mix(nodes + np.uint64(seed * PROJECTIONS + order)) / 2.0**64 if mixed else 0.5 + np.arctan(projected[:, SIGNS]) / np.pi
                place = order * (1 << SIGNS) + signs + within
                yield pa.record_batch([pa.array(place), *(batch.column(c) for c in ("node", "component", "unit"))], names=["place", "node", "component", "unit"])

    return run


def _compare_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most similar nodes of other groups among those next to each node."""
    for batch in batches:
        units, nodes, groups = matrix_of(batch.column("unit")), np.asarray(batch.column("node")), np.asarray(batch.column("component"))
        for at in range(0, max(len(nodes) - NEXT_TO // 2, 1), NEXT_TO // 2):
            part, own, group = (x[at : at + NEXT_TO] for x in (units, nodes, groups))
            similarity = part @ part.T
            similarity[group[:, None] == group[None, :]] = -1
            best = np.argsort(-similarity, axis=1)[:, :NEIGHBOURS]
            rows = np.repeat(np.arange(len(own)), best.shape[1])
            values = similarity[rows, best.ravel()]
            useful = values >= USEFUL
            yield _pairs(own[rows[useful]], own[best.ravel()[useful]], values[useful])


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = (matrix_of(batch.column("unit")) * matrix_of(batch.column("other_unit"))).sum(axis=1) if len(batch) else np.zeros(0)
        yield _pairs(batch.column("node"), batch.column("other"), values)


def _nearest(pairs: DataFrame) -> DataFrame:
    """Each node's list: its NEIGHBOURS most similar others, from pairs in either direction."""
    both = pairs.unionAll(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"), "similarity"))
    once = both.groupBy("node", "other").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("node").orderBy(F.desc("similarity"), "other")
    ranked = once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS)
    return stored(ranked.drop("place"), "neighbours")


def neighbour_lists(nodes: DataFrame, threshold: float = THRESHOLD, seed: int = 0, known: DataFrame | None = None) -> DataFrame:
    """(node, other, similarity): the refined lists of `nodes(node, component, vector)`, whose vectors have length 1.

    A list holds nodes of other components only.  Where these are groups, `known(a, b)` are
    the links that made them; the search then also follows those.
    """
    nodes = nodes.select("node", "component", F.col("vector").alias("unit"))
    placed = nodes.mapInArrow(_placed(seed, known is not None), "place double, node long, component long, unit array<double>")
    lists = _nearest(placed.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(_compare_next, PAIRS))
    # Groups may have no link yet and still come nearer to each other.
    gain, least = (F.count_if(F.col("similarity") >= threshold), 1.01) if known is None else (F.coalesce(F.sum("similarity"), F.lit(0.0)), 1.001)
    reached = lists.agg(gain).first()[0]
    others = nodes.select(F.col("node").alias("other"), F.col("component").alias("other_component"), F.col("unit").alias("other_unit"))
    for _ in range(ROUNDS):
        step = lists.select(F.col("node").alias("other"), F.col("other").alias("next"))
        if known is not None:
            step = step.unionAll(known.select(F.col("a").alias("other"), F.col("b").alias("next")))
        further = lists.select("node", "other").join(step, "other").select("node", F.col("next").alias("other"))
        if known is not None:
            further = further.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other"))
        further = further.where("node < other").distinct().join(lists.select("node", "other"), ["node", "other"], "left_anti")
        compared = further.join(nodes, "node").join(others, "other").where("component <> other_component").mapInArrow(_compare_pairs, PAIRS)
        lists = _nearest(lists.unionAll(compared.where(F.col("similarity") >= USEFUL)))
        found = lists.agg(gain).first()[0]
        if found <= least * reached:
            break
        reached = found
    return lists


def _links(lists: DataFrame, threshold: float) -> DataFrame:
    return lists.where(F.col("similarity") >= threshold).select(F.col("node").alias("a"), F.col("other").alias("b"))


def _count_links(threshold: float):
    """For each node of one block its links into another block of its group, copies counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(batch.column("members"), batch.column("others")):
                a, b = own.values, others.values
                linked = matrix_of(a.field("vector")) @ matrix_of(b.field("vector")).T >= threshold
                linked &= np.asarray(a.field("node"))[:, None] != np.asarray(b.field("node"))[None, :]
                yield pa.record_batch([a.field("node"), pa.array(linked @ np.asarray(b.field("copies")), pa.int64())], names=["node", "links"])

    return run


def _links_in_groups(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(node, links) for the nodes of `groups(node, component)`."""
    sizes = stored(groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks")), "groups")
    members = groups.join(sizes, "component").join(nodes, "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocks = members.groupBy("component", block.alias("block")).agg(F.collect_list(F.struct("node", "vector", "copies")).alias("members"))
    blocks = stored(blocks, "groups")
    paired = blocks.select("component", "members").join(blocks.select("component", F.col("members").alias("others")), "component")
    return paired.select("members", "others").mapInArrow(_count_links(threshold), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def _missed_links(nodes: DataFrame, groups: DataFrame, threshold: float, seed: int) -> tuple[DataFrame, float]:
    """Links between groups that AUDITED nodes have, and the share of their links that lie within groups.

    The nodes are chosen by hash, half of them from those with links, and compared with
    every node of `nodes(node, component, vector, copies)`.  Each has one link (a, b) to
    every other group that a batch of nodes links it to.
    """
    chosen = nodes.orderBy(F.xxhash64("node", F.lit(2 * seed))).limit(AUDITED // 2).select("node", "component", "vector")
    linked = groups.select("node").orderBy(F.xxhash64("node", F.lit(2 * seed + 1))).limit(AUDITED // 2).join(nodes, "node").select("node", "component", "vector")
    rows = chosen.unionAll(linked).collect()
    ids, own = (np.array([r[c] for r in rows], dtype=np.int64) for c in ("node", "component"))
    vectors = np.array([r["vector"] for r in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            others, component, copies = (np.asarray(batch.column(c)) for c in ("node", "component", "copies"))
            linked = vectors @ matrix_of(batch.column("vector")).T >= threshold
            linked &= ids[:, None] != others[None, :]
            outside = linked & (own[:, None] != component[None, :])
            pairs = [(ids[i], others[j]) for i in np.flatnonzero(outside.any(axis=1)) for j in np.flatnonzero(outside[i])[np.unique(component[outside[i]], return_index=True)[1]]]
            a, b = zip(*pairs, (None, None))
            sums = [[0] * len(pairs) + [int((x @ copies).sum())] for x in (linked, outside)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (a, b, *sums)], names=["a", "b", "links", "missed"])

    if not rows:
        return groups.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0), 1.0
    found = stored(nodes.select("node", "component", "copies", "vector").mapInArrow(run, "a long, b long, links long, missed long"), "links")
    links, missed = found.agg(F.sum("links"), F.sum("missed")).first()
    return found.where("a is not null").select("a", "b"), 1 - missed / links if links else 1.0


def _all_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all groups of `nodes(node, vector, copies)`."""
    links = stored(_links(neighbour_lists(nodes.withColumn("component", F.col("node")), threshold), threshold), "links")
    seed, everywhere = 0, False
    while True:
        seed += 1
        groups = stored(connected_components(links), "groups")
        grouped = stored(nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "vector", "copies"), "groups")
        full = links.groupBy(F.col("a").alias("node")).count().where(F.col("count") >= NEIGHBOURS)
        found = None
        if everywhere or not full.isEmpty():
            searched = grouped if everywhere else grouped.join(full, "node", "left_semi")
            found = _links(neighbour_lists(searched, threshold, seed, links), threshold)
        everywhere = False
        if found is None or found.isEmpty():
            found, recall = _missed_links(grouped, groups, threshold, seed)
            if found.isEmpty():
                return links
            everywhere = recall < RECALL
        links = stored(links.unionAll(found), "links")


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of `embeddings(vec_id, embedding)`: vec_id, n_links, component_id and kept.

    Vectors are linked from a cosine of `threshold` on.  n_links counts the other vectors
    linked directly, copies included; component_id is the smallest vec_id that links lead
    to, and the vector with that id is kept.  Vectors that cannot be compared (see
    `usable_vectors`) and single ones are groups of their own.
    """
    rows = usable_vectors(embeddings).distinct()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x))
    rows = rows.select("vec_id", F.xxhash64("vector").alias("node"), F.transform("vector", lambda x: x / length).alias("vector"))
    nodes = rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.min("vector").alias("vector"))
    nodes = stored(nodes, "vectors")
    groups = stored(connected_components(_all_links(nodes, threshold)), "groups")
    counts = stored(_links_in_groups(nodes, groups, threshold), "links")
    least = stored(groups.join(nodes.select("node", "vec_id"), "node").groupBy("component").agg(F.min("vec_id").alias("component_id")), "groups")
    placed = groups.join(least, "component").select("node", "component_id")
    known = nodes.select("node", "copies", F.col("vec_id").alias("first_id")).join(placed, "node", "left").join(counts, "node", "left")
    known = stored(known.select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")), "links")
    result = embeddings.select(F.col("vec_id").cast("long"), F.xxhash64(F.col("embedding").cast("array<double>")).alias("node")).join(known, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
