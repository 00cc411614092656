"""Approximate nearest neighbours through a robust-pruned directed graph.

The distinct vectors are dealt to shards by hash.  Each shard starts from a random graph.
Greedy searches through it propose neighbours for every vector, and pruning keeps a
neighbour only if none kept before is much closer to it, so edges point in different
directions and some lead far.  Repeating this with the better graph converges quickly.
A beam search answers each query in every shard, and the shards' answers are merged.  The
searches compare in single precision, so the whole beam is measured again in double.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.llm.stored import stored
from taskweave.llm.vectors import matrix_of, usable_vectors

SHARD_VECTORS = 4_000
DEGREE = 32
# Beam widths of the searches that build the graph and of those that answer queries.
BUILD_BEAM, QUERY_BEAM = 64, 192
RELAXATION = 1.2
ROUNDS = 2
QUERY_BLOCK = 2_000
SEARCH_BATCH = 256


def _distances(points: np.ndarray, norms: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own list of points, less the query's square."""
    return norms[ids] - 2 * np.einsum("qd,qkd->qk", queries, points[ids])


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, width: int = 4) -> np.ndarray:
    """For each query the points that a search from point 0 ends with, nearest first; -1 where there are fewer.

    A step follows the edges of the `width` nearest points not followed yet.
    """
    norms, rows = (points**2).sum(axis=1), np.arange(len(queries))[:, None]
    beam = min(beam, len(points))
    ids = np.full((len(queries), beam), -1)
    distances = np.full((len(queries), beam), np.inf, dtype=points.dtype)
    ids[:, 0] = 0
    distances[:, 0] = _distances(points, norms, queries, ids[:, :1])[:, 0]
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)  # the last column stands for no point
    seen[:, [0, -1]] = True
    followed = ids < 0
    while not followed.all():
        at = np.argsort(np.where(followed, np.inf, distances), axis=1)[:, :width]
        open_ = ~followed[rows, at]
        followed[rows, at] = True
        found = np.where(open_[:, :, None], graph[ids[rows, at]], -1).reshape(len(queries), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        new = np.where(found < 0, np.inf, _distances(points, norms, queries, found))
        ids, distances = np.concatenate([ids, found], axis=1), np.concatenate([distances, new.astype(points.dtype)], axis=1)
        followed = np.concatenate([followed, found < 0], axis=1)
        best = np.argsort(distances, axis=1, kind="stable")[:, :beam]
        ids, distances, followed = ids[rows, best], distances[rows, best], followed[rows, best] | (ids[rows, best] < 0)
    return ids


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int = DEGREE, relaxation: float = RELAXATION) -> np.ndarray:
    """Up to `degree` diverse neighbours of each node from its row of candidates (-1 for none)."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == nodes[:, None]] = -1
    own = points[candidates]
    to_node = np.where(candidates < 0, np.inf, ((own - points[nodes][:, None]) ** 2).sum(axis=2))
    squares = (own**2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * own @ own.transpose(0, 2, 1)
    left, rows = to_node.copy(), np.arange(len(nodes))
    kept = np.full((len(nodes), degree), -1)
    for k in range(degree):
        nearest = left.argmin(axis=1)
        some = np.isfinite(left[rows, nearest])
        kept[some, k] = candidates[rows, nearest][some]
        left[(relaxation**2 * between[rows, nearest] <= to_node) & some[:, None]] = np.inf
        left[rows, nearest] = np.inf
    return kept


def _with_reverse_edges(graph: np.ndarray, extra: int) -> np.ndarray:
    """Each row with up to `extra` of the nodes that point to it."""
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])[graph.ravel() >= 0]
    targets = graph.ravel()[graph.ravel() >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    place = np.arange(len(targets)) - np.searchsorted(targets, targets)
    back = np.full((len(graph), extra), -1)
    back[targets[place < extra], place[place < extra]] = sources[place < extra]
    return np.concatenate([graph, back], axis=1)


def build_graph(points: np.ndarray, seed: int = 7) -> np.ndarray:
    """The pruned graph of a shard: a row of neighbours (-1 for none) for each point."""
    rng = np.random.default_rng(seed)
    graph = rng.integers(0, len(points), (len(points), DEGREE))
    parts = np.array_split(np.arange(len(points)), -(-len(points) // SEARCH_BATCH))
    for _ in range(ROUNDS):
        found = [np.concatenate([beam_search(points, graph, points[p], BUILD_BEAM), graph[p]], axis=1) for p in parts]
        graph = np.concatenate([robust_prune(points, p, f) for p, f in zip(parts, found)])
        both = _with_reverse_edges(graph, 2 * DEGREE)
        graph = np.concatenate([robust_prune(points, p, both[p]) for p in parts])
    links = rng.integers(0, len(points), (len(points), 2))  # no part of the graph may be cut off
    return np.concatenate([graph, links], axis=1)


def _index_shard(table: pa.Table) -> pa.Table:
    vectors = matrix_of(table["vector"])
    graph = build_graph(vectors.astype(np.float32)).astype(np.int32)
    return pa.table({"shard": table["shard"][:1], "vec_ids": pa.array([table["vec_ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))), "vectors": [vectors.tobytes()], "graph": [graph.tobytes()]})


def build_index(embeddings: DataFrame, copies: int) -> DataFrame:
    """One row per shard with its distinct vectors, their graph, and of each vector the `copies` smallest vec_ids."""
    ids = Window.partitionBy("vector").orderBy("vec_id")
    rows = embeddings.distinct().withColumn("rank", F.row_number().over(ids)).where(F.col("rank") <= copies)
    distinct = stored(rows.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")), "vectors")
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(_index_shard, "shard int, vec_ids array<array<long>>, vectors binary, graph binary")


def _search_shards(neighbours: int):
    names = ["query_id", "vec_id", "score"]

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                queries = matrix_of(batch.column("query_vectors")[row].values)
                query_ids = batch.column("query_ids")[row].as_py()
                vec_ids = batch.column("vec_ids")[row].as_py()
                vectors = np.frombuffer(batch.column("vectors")[row].as_buffer()).reshape(len(vec_ids), -1)
                graph = np.frombuffer(batch.column("graph")[row].as_buffer(), dtype=np.int32).reshape(len(vec_ids), -1)
                points, found = vectors.astype(np.float32), []
                for at in range(0, len(queries), SEARCH_BATCH):
                    part = queries[at : at + SEARCH_BATCH]
                    ends = beam_search(points, graph, part.astype(np.float32), QUERY_BEAM)
                    scores = np.where(ends < 0, np.inf, np.sqrt(((vectors[ends] - part[:, None]) ** 2).sum(axis=2)))
                    last = np.sort(scores, axis=1)[:, : neighbours + 1][:, -1:]  # the query itself may be one of them
                    for q, k in np.argwhere((scores <= last) & (ends >= 0)):
                        found += ((query_ids[at + q], i, float(scores[q, k])) for i in vec_ids[ends[q, k]])
                columns = zip(*found) if found else [[]] * 3
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=names)

    return run


def search(index: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of the nearest found for `queries(vec_id, vector)`.

    A query is no answer to itself.  Ties go to the smaller vec_id.
    """
    index = stored(index, "graph_index")
    last = index.agg(F.max("shard")).first()[0] or 0
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() // QUERY_BLOCK))))
    blocks = queries.groupBy(block.alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    asked = blocks.select(F.col("queries.vec_id").alias("query_ids"), F.col("queries.vector").alias("query_vectors"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    # Every shard gets every query, far too much for a broadcast although `queries` is small.
    found = asked.join(index.hint("merge"), "shard").mapInArrow(_search_shards(neighbours), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.where("query_id <> vec_id").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(embeddings: DataFrame, neighbours: int = 10, every: int = 100) -> DataFrame:
    """The nearest vectors of each vector whose vec_id is divisible by `every`, among all others.

    `embeddings` needs vec_id and embedding.  Rows that `usable_vectors` leaves out take no
    part; of rows that repeat a vec_id with different vectors, the smallest vector asks.
    """
    rows = stored(usable_vectors(embeddings), "vectors")
    asking = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return search(build_index(rows, neighbours + 1), stored(asking, "queries"), neighbours)
