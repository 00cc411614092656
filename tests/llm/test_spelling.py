"""Spelling variants against a comparison through shared patterns, on invented words."""

from __future__ import annotations

import random
from collections import defaultdict

from taskweave.llm import spelling


def near_by_pattern(words):
    """Per word all words that one inserted, deleted or replaced letter away."""
    near, patterns = defaultdict(set), defaultdict(set)
    for word in words:
        for k in range(len(word)):
            patterns[word[:k], word[k + 1 :]].add(word)
            shorter = word[:k] + word[k + 1 :]
            if shorter in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for alike in patterns.values():
        for word in alike:
            near[word] |= alike - {word}
    return near


def variants_by_pattern(counts, ratio):
    near, forms = near_by_pattern(counts), {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= ratio * n:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def invented_words(seed, letters, longest, n):
    draw = random.Random(seed)
    return {"".join(draw.choice(letters) for _ in range(draw.randint(1, longest))) for _ in range(n)}


def test_near_words():
    words = sorted(invented_words(1, "abé", 9, 1500))
    near = near_by_pattern(set(words))
    found = {(words[i], words[j]) for i, j in zip(*spelling.near_words(words, words))}
    assert found == {(a, b) for a in words for b in near[a]}


def test_variants(spark):
    draw = random.Random(2)
    words = {w for w in invented_words(3, "abéz", 9, 4000) if len(w) >= 4} | {"long" * 3000, "long" * 3000 + "s", "abaaba" * 4}
    counts = {w: draw.choice([1, 2, 3, 20, 25, 300, 4000]) for w in words}
    rows = spark.createDataFrame([*((w, n, "x") for w, n in counts.items()), (None, 5, "x")], "word string, n long, form string")
    for ratio in (2, 10):
        found = spelling.spelling_variants(rows.repartition(5), ratio).collect()
        assert len(found) == len(counts) and set(map(tuple, found)) == variants_by_pattern(counts, ratio)


def test_large_groups_share_no_index(spark):
    # all words agree in three quarters of their letters, so they fill several indexes
    words = {"samesamesame" + a + b + c for a in "abcdefghijklmno" for b in "abcdefghijklmno" for c in "abcdefghijklmno"}
    rows = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    found = spelling.spelling_variants(rows).collect()
    assert len(found) == 15**3 and {r.n_near for r in found} == {42}


def test_words_of_texts(spark):
    rows = [(1, "Straße, STRASSE ÉTÉ naïve-Word x2y"), (2, None), (None, "Letters letters LETTERS"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = spelling.words_of(docs)
    assert sorted(r.word for r in words.where("doc_id = 1").collect()) == sorted(["straße", "strasse", "ÉtÉ", "naïve", "word", "x", "y"])
    assert [tuple(r) for r in spelling.count_words(words).collect()] == [("letters", 3)]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
