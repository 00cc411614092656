"""The n-gram join against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from taskweave.llm import ngram_join
from taskweave.llm.ngram_join import similar_groups, without_near_copies


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)]


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(400)}"
    common = [word() for _ in range(40)]
    texts = ["", None, " \n\t", "one", "One", "a b c d", "A b c\nd", "a b c d e", "\x1cx y", "é É x y z ü"]
    for size in (3, 8, 12, 14, 17, 20, 30, 60, 200):
        base = [word() for _ in range(size)]
        texts += [edited(rng, base, edits) for edits in (0, 0, 0, 1, 1, 1, 2, 3)]
        texts += [" ".join(base[cut:]) for cut in (1, 2)] + [" ".join(base + [word()])]
        texts += [" ".join([*base, *common]), " ".join([*common, *base])]
    long = [word() for _ in range(300)]
    for step in range(12):  # a chain: neighbours are similar, the ends are not
        texts.append(" ".join(long[15 * step : 15 * step + 150]))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = [tuple(r) for r in similar_groups(docs).collect()]
    assert sorted(found) == sorted(brute_force(rows))


def test_odd_rows(spark):
    text = "some words that are long enough to make more than one shingle"
    rows = [(7, text, 1), (7, text, 1), (3, text.upper(), 2), (None, text, 3), (None, None, None), (9, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(docs).collect()), key=str)
    assert found == sorted([(7, 8, 3), (7, 8, 3), (3, 8, 3), (None, 8, 3), (None, 0, None), (9, 0, 9)], key=str)
    kept = without_near_copies(docs).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["3", "9", "None", "None"]


def test_other_texts_under_a_doc_id_stay(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in "xy")
    rows = [(4, one, "a"), (4, two, "b"), (4, two, "b"), (5, two + " end", "c"), (3, one + " end", "d"), (6, "", "e"), (6, " ", "f"), (6, " ", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    assert sorted(r.component for r in without_near_copies(docs).collect()) == ["b", "d", "e", "f"]


def test_short_texts_that_share_a_subset(spark):
    # All but the last word are equal, in more texts than one block or partition holds.
    rows = [(i, " ".join(f"w{k}" for k in range(13)) + f" last{i}") for i in range(600)]
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert {r.component_id for r in groups} == {0}


def test_entries_of_many_short_texts_are_handed_on_in_parts():
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(22)) for _ in range(400)]
    counts = np.ones(1 << ngram_join.BUCKET_BITS, dtype=np.int64)
    parts = list(ngram_join._entries(counts, 18, 5, 80)(iter([pa.record_batch([texts], names=["text"])])))
    of_a_text = sum(p.num_rows for p in parts) // len(texts)
    assert of_a_text > 1000 and len({n for p in parts for n in p.column("node").to_pylist()}) == len(texts)
    assert max(p.num_rows for p in parts) < 250_000 + of_a_text + 1


@pytest.mark.parametrize("sets_in_task", [1, 5])
def test_split_lists_lose_no_link(spark, monkeypatch, sets_in_task):
    monkeypatch.setattr(ngram_join, "SETS_IN_TASK", sets_in_task)
    rows = made_up_rows(3)
    found = [tuple(r) for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()]
    assert sorted(found) == sorted(brute_force(rows))


@pytest.mark.parametrize("size, changed", [(1, 1), (40, 3), (400, 60), (5000, 900)])
def test_bitmaps_differ_in_no_more_bits_than_sets_in_shingles(size, changed):
    hashes = np.random.default_rng(size).integers(0, 2**64, size + changed, dtype=np.uint64)
    one, two = hashes[:size], hashes[changed:]
    differing = sum(int(x).bit_count() for x in (ngram_join.flipped_bits(one) ^ ngram_join.flipped_bits(two)).view(np.uint64))
    assert differing <= len(set(one.tolist()) ^ set(two.tolist()))
    assert not ngram_join.flipped_bits(one[:0]).any()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).collect() == []
    assert without_near_copies(docs).collect() == []
