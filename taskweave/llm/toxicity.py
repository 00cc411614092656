"""Toxic documents by a subword-bag classifier.

A word is the average of vectors for itself and for its character n-grams, a passage the
average of its words, and a linear softmax over that average gives the passage's
probability.  Vectors and softmax are trained together.  Misspelled or inflected words
that no training text holds share n-grams, and so vectors, with those it does.

Labels belong to whole documents, insults to a few of their words.  So a document scores
as its worst passage, and training soon keeps only the worst passages of toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.llm.hashing import SpanHasher, blocks

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 4
DIMENSIONS = 8
# At most this many labelled documents of each label train the model, chosen by hash.
TRAINING_DOCUMENTS = 800
STEPS, RELABEL_FROM = 50, 15
DECAY = 3e-5
# Texts are learned from and scored in groups of this many bytes; a group's hashes take about 50 times its size.
LEARNED_BYTES, SCORED_BYTES = 2_000_000, 250_000
# A word or n-gram that fewer training documents hold tells nothing and gets no weight.
LEAST_DOCUMENTS = 3
THRESHOLD = 0.7
# Every so many clean training documents only check the fit: this share of them must pass.
CHECKED, CLEAN_KEPT = 4, 0.99


class Model(NamedTuple):
    """What each bucket adds to a passage's log odds, and the log odds of an empty text."""

    weights: np.ndarray
    bias: float


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The words of a group of texts as buckets.

    Returns each text's first word (one more entry at the end), the bucket of each word, and
    for every n-gram length the bucket at each byte with each word's first and end byte.
    An n-gram may take in the gap on either side of its word.
    """
    data = np.frombuffer(b" " + b" ".join(t.decode("utf-8", "replace").lower().encode() for t in texts) + b" ", dtype=np.uint8)
    inside = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    data = np.where(inside, data, 32).astype(np.uint8)
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    limits = np.cumsum([1] + [len(t.decode("utf-8", "replace").lower().encode()) + 1 for t in texts])
    hasher, mask = SpanHasher(data), np.uint64(BUCKETS - 1)
    grams = []
    for n in GRAMS:
        buckets = (hasher.windows(n) & mask).astype(np.int64)
        grams.append((buckets, starts - 1, np.maximum(starts - 1, np.minimum(ends + 2 - n, len(buckets)))))
    return np.searchsorted(starts, limits), (hasher.spans(starts, ends) & mask).astype(np.int64), grams


def _word_weights(weights: np.ndarray, words: np.ndarray, grams) -> np.ndarray:
    total, count = weights[words].astype(np.float64), np.ones(len(words))
    for buckets, first, end in grams:
        sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
        total += sums[end] - sums[first]
        count += end - first
    return total / count


def score_texts(model: Model, texts: list[bytes]) -> list[float]:
    """The probability of each text's worst passage."""
    first, words, grams = _features(texts)
    sums = np.concatenate([[0.0], np.cumsum(_word_weights(model.weights, words, grams))])
    scores = []
    for a, b in zip(first[:-1], first[1:]):
        cuts = np.append(np.arange(a, b, PASSAGE_WORDS), b)
        passages = np.diff(sums[cuts]) / np.diff(cuts) if b > a else np.zeros(1)
        scores.append(float(1 / (1 + np.exp(-np.clip(passages.max() + model.bias, -50, 50)))))
    return scores


class _Bag:
    """Averages over groups of rows of a matrix, and their gradient."""

    def __init__(self, rows: np.ndarray, group: np.ndarray, groups: int) -> None:
        self.rows, self.group = rows, group
        self.share = 1 / np.maximum(np.bincount(group, minlength=groups), 1)
        self.groups = groups

    def average(self, matrix: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.group, column[self.rows], self.groups) * self.share for column in matrix.T], axis=1)

    def gradient(self, of_average: np.ndarray, rows: int) -> np.ndarray:
        scaled = of_average * self.share[:, None]
        return np.stack([np.bincount(self.rows, column[self.group], rows) for column in scaled.T], axis=1)


def _bags(texts: list[bytes]) -> tuple[_Bag, _Bag, np.ndarray]:
    """Buckets averaged to distinct words, words averaged to passages, and each passage's text."""
    all_words, buckets, owners, passages, texts_of_passages = [], [], [], [], []
    known: dict[int, int] = {}
    at, passage = 0, 0
    for _, group in blocks(texts, LEARNED_BYTES):
        first, words, grams = _features(group)
        new, place = np.unique(words, return_index=True)
        for bucket, i in zip(new.tolist(), place.tolist()):
            if bucket not in known:
                known[bucket] = len(known)
                own = np.concatenate([[bucket], *(g[a[i] : b[i]] for g, a, b in grams)])
                buckets.append(own)
                owners.append(np.full(len(own), known[bucket]))
        ids = np.array([known[b] for b in new.tolist()], dtype=np.int64)
        all_words.append(ids[np.searchsorted(new, words)])
        for text, (a, b) in enumerate(zip(first[:-1], first[1:]), at):
            own = np.arange(b - a) // PASSAGE_WORDS
            passages.append(passage + own)
            count = int(own[-1]) + 1 if len(own) else 0
            texts_of_passages += [text] * count
            passage += count
        at += len(group)
    return (
        _Bag(np.concatenate(buckets), np.concatenate(owners), len(known)),
        _Bag(np.concatenate(all_words), np.concatenate(passages), passage),
        np.array(texts_of_passages, dtype=np.int64),
    )


def train(texts: list[bytes], labels: list[int]) -> Model:
    """A model from whole-text labels (1 toxic, 0 not); without both labels nothing is toxic.

    A fit to few documents takes chance words for insults.  If clean documents that it has not
    seen fail, all scores are lowered until the share CLEAN_KEPT of them passes.
    """
    clean = [t for t, label in zip(texts, labels) if not label]
    checks = clean[::CHECKED]
    used = [t for i, t in enumerate(clean) if i % CHECKED]
    toxic = [t for t, label in zip(texts, labels) if label]
    model = _fit(used + toxic, [0] * len(used) + [1] * len(toxic))
    scores = [s for _, group in blocks(checks, SCORED_BYTES) for s in score_texts(model, group)]
    if scores:
        highest = np.quantile(scores, CLEAN_KEPT, method="higher")
        limit = THRESHOLD - 0.01
        excess = np.log(highest / max(1 - highest, 1e-12)) - np.log(limit / (1 - limit))
        model = model._replace(bias=model.bias - max(0.0, float(excess)))
    return model


def _fit(texts: list[bytes], labels: list[int]) -> Model:
    """Vectors and softmax, trained together with Adam."""
    toxic = np.array(labels, dtype=bool)
    if not len(texts) or toxic.all() or not toxic.any() or not any(t.strip() for t in texts):
        return Model(np.zeros(BUCKETS, dtype=np.float32), -1.0)
    word_bag, passage_bag, text = _bags(texts)
    used, word_bag.rows = np.unique(word_bag.rows, return_inverse=True)
    held = np.unique(passage_bag.rows * len(texts) + text[passage_bag.group]) // len(texts)
    documents = np.bincount(held, minlength=word_bag.groups)
    telling = np.bincount(word_bag.rows, documents[word_bag.group], len(used)) >= LEAST_DOCUMENTS
    rng = np.random.default_rng(7)
    parts = {"vectors": rng.normal(0, 0.1, (len(used), DIMENSIONS)), "softmax": rng.normal(0, 0.1, (DIMENSIONS, 2)), "bias": np.zeros(2)}
    parts["vectors"] *= telling[:, None]
    means, squares = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
    positive, kept = toxic[text], np.ones(len(text), dtype=bool)
    for step in range(1, STEPS + 1):
        words = word_bag.average(parts["vectors"])
        passages = passage_bag.average(words)
        logits = passages @ parts["softmax"] + parts["bias"]
        odds = logits[:, 1] - logits[:, 0]
        if step >= RELABEL_FROM and step % 5 == 0:
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, text, odds)
            kept = ~positive | (odds >= np.minimum(worst[text], 2.0))
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        balance = np.where(positive, 0.5 / max((positive & kept).sum(), 1), 0.5 / max((~positive).sum(), 1)) * kept
        error = ((chance - positive) * balance)[:, None] * np.array([[-1.0, 1.0]])
        of_passages = error @ parts["softmax"].T
        of_words = passage_bag.gradient(of_passages, len(words))
        slopes = {"vectors": word_bag.gradient(of_words, len(used)) * telling[:, None] + DECAY * parts["vectors"], "softmax": passages.T @ error + DECAY * parts["softmax"], "bias": error.sum(axis=0)}
        for name, slope in slopes.items():
            means[name] = 0.9 * means[name] + 0.1 * slope
            squares[name] = 0.99 * squares[name] + 0.01 * slope**2
            move = means[name] / (1 - 0.9**step) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-9)
            parts[name] = parts[name] - 0.1 * move
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = parts["vectors"] @ (parts["softmax"][:, 1] - parts["softmax"][:, 0])
    return Model(weights, float(parts["bias"][1] - parts["bias"][0]))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: a third of all documents, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on up to TRAINING_DOCUMENTS documents of each label that are not held out.

    One task trains; only the weights reach the driver.
    """
    known = labels.where("toxic is not null").where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(f"toxic = {label}").orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS) for label in (0, 1)]
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    fitted = rows.repartition(1).mapInArrow(_train_rows, "weights binary, bias double").first()
    return Model(np.frombuffer(fitted["weights"], dtype=np.float32), fitted["bias"]) if fitted else train([], [])


def _train_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model trained on all rows, as one row."""
    rows = sorted((r["doc_id"], r["text"] or "", r["toxic"]) for batch in batches for r in batch.to_pylist())
    model = train([text.encode() for _, text, _ in rows], [label for _, _, label in rows])
    yield pa.record_batch([pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([float(model.bias)])], names=["weights", "bias"])


def toxicity_of(model: Model):
    """A column function: the probability that a text is toxic; null and empty texts get that of no words."""

    @F.pandas_udf("double")
    def of_text(texts: pd.Series) -> pd.Series:
        encoded = (text.encode() if text else None for text in texts)
        return pd.Series([s for _, group in blocks(encoded, SCORED_BYTES) for s in score_texts(model, group)], dtype="float64")

    return of_text


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from THRESHOLD on) for every row of `docs(doc_id, text)`."""
    scored = docs.select("doc_id", toxicity_of(model)(F.col("text").cast("string")).alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` that score below THRESHOLD, with all their columns."""
    return docs.where(toxicity_of(model)(F.col("text").cast("string")) < THRESHOLD)
