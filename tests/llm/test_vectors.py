"""Vector search and dedup against comparisons of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np

from taskweave.llm.graph_search import nearest_neighbours
from taskweave.llm.vector_dedup import near_duplicates
from tests.test_plans import plan_text

SCHEMA = "vec_id long, embedding array<float>, label int, node long, score double"


def made_up_vectors(seed: int = 3) -> list[tuple[int, list[float]]]:
    rng = np.random.default_rng(seed)
    vectors = list(rng.normal(size=(700, 24)))
    for size in (2, 3, 40):
        centre = rng.normal(size=24)
        vectors += [centre + rng.normal(size=24) * 0.12 for _ in range(size)]
    vectors += [vectors[0]] * 15 + [3 * vectors[1]]
    order = rng.permutation(len(vectors))
    return [(int(i), [float(x) for x in np.float32(v)]) for i, v in zip(order, vectors)]


ODD = [(1000, None), (1100, [0.0] * 24), (1200, [float("nan")] * 24), (1300, [None] + [1.0] * 23), (1400, [float("inf")] * 24), (1500, []), (1600, [1.0])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, 3.0) for i, v in rows], SCHEMA).repartition(4)


def test_search_finds_the_nearest(spark):
    rows = made_up_vectors()
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found: dict[int, list] = {}
    for r in nearest_neighbours(table(spark, rows + ODD), every=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == {i for i in ids.tolist() if i % 10 == 0}
    hits = 0
    for query, own in found.items():
        distances = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        true = sorted((d, i) for d, i in zip(distances.tolist(), ids.tolist()) if i != query)[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert all(abs(r.score - distances[ids == r.vec_id][0]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & {i for _, i in true})
    assert hits >= 0.9 * 10 * len(found)


def test_search_tells_very_close_vectors_apart(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=24) + rng.normal(size=(1500, 24)) * 0.001 for _ in range(4)]).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))  # more than one shard holds
    found: dict[int, set] = {}
    for r in nearest_neighbours(table(spark, rows)).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    exact, hits = vectors.astype(float), 0
    for query, own in found.items():
        distances = ((exact - exact[query]) ** 2).sum(axis=1)
        distances[query] = np.inf
        hits += len(own & set(np.argsort(distances)[:10].tolist()))
    assert len(found) == 60 and hits >= 0.95 * 600


def groups_by_brute_force(rows):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    component = ids.copy()
    for _ in range(len(ids)):
        least = np.minimum(component, np.where(linked, component, 10**9).min(axis=1))
        if (least == component).all():
            break
        component = least
    return {i: (n, c, i == c) for i, n, c in zip(ids.tolist(), linked.sum(axis=1).tolist(), component.tolist())}


def test_dedup_equals_a_comparison_of_all_pairs(spark):
    rows = made_up_vectors()
    expected = groups_by_brute_force(rows) | {i: (0, i, True) for i, _ in ODD}
    found = near_duplicates(table(spark, rows + ODD)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected and len(found) == len(expected)


def test_dense_groups_next_to_each_other_are_linked(spark):
    rng = np.random.default_rng(4)
    vectors = list(rng.normal(size=(500, 24)))
    for size in (30, 400):
        centre, aside = rng.normal(size=(2, 24))
        aside -= centre * (aside @ centre) / (centre @ centre)
        aside *= np.linalg.norm(centre) / np.linalg.norm(aside)
        for angle in (0, 0.42):  # a cosine of 0.913 between the centres
            vectors += [np.cos(angle) * centre + np.sin(angle) * aside + rng.normal(size=24) * 0.03 for _ in range(size)]
    rows = [(int(i), [float(x) for x in np.float32(v)]) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    expected = groups_by_brute_force(rows)
    assert len({c for _, c, _ in expected.values()}) == 502
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(table(spark, rows)).collect()} == expected


def test_few_rows(spark):
    for rows in ([], ODD, [(0, [1.0, 2.0])]):
        assert nearest_neighbours(table(spark, rows)).collect() == []
        assert near_duplicates(table(spark, rows)).count() == len(rows)
    pair = table(spark, [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (5, [1.0, 2.0])])
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(pair).collect()] == [(0, 1, 5, 0.0)]
    assert {(r.vec_id, r.n_links, r.component_id) for r in near_duplicates(pair).collect()} == {(0, 1, 0), (5, 1, 0)}


def test_queries_are_not_broadcast_to_all_shards(spark):
    values = np.random.default_rng(3).normal(size=(400, 4)).tolist()
    found = nearest_neighbours(spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>"))
    assert found.count() == 40
    assert "BroadcastHashJoin" not in plan_text(found)
