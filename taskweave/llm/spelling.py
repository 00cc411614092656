"""Rare spellings of words, grouped under the usual one.

Two words are near if one letter inserted, deleted or replaced turns one into the other.  A
bit-sliced index finds them: for each position and letter it holds a bitset of the words with
that letter there.  A query word is read letter by letter, and a few bitset operations keep,
for all words at once, which still agree with it and which have agreed but for one letter;
words with a letter more or less are looked up one position further on or back.

One letter leaves three quarters of a word alone.  So the words are dealt out by what is left
when a quarter is cut out, and each index covers words that agree in three quarters, a group
that grows with the alphabet and not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.stored import stored

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a spelling of a near one that is at least this many times as frequent.
RATIO = 10
QUARTERS = 4
# Words in one index, if they have at most 16 letters; fewer if they are longer.
INDEXED = 1024


def words_of(docs: DataFrame) -> DataFrame:
    """doc_id and `word`, a row for each run of letters in the texts, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """`word` and `n`, how often it occurs, for words that are long and frequent enough."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _dealt(counted: DataFrame) -> DataFrame:
    """Each word once for each quarter that may hold the difference, with a key for the rest.

    The quarters are those of the shorter word of a pair, so a word counts as the shorter and
    as the longer one.
    """
    length = F.char_length("word")
    rows = counted.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"), length.alias("length"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS - 1))).alias("quarter"))
    start, end = (F.floor(F.col("shorter") * (F.col("quarter") + k) / QUARTERS).cast("int") for k in (0, 1))
    behind = F.col("shorter") - end
    rest = (F.substr("word", F.lit(1), start), F.substr("word", F.col("length") - behind + 1, behind))
    return rows.select("shorter", F.xxhash64("shorter", "quarter", *rest).alias("key"), "word", "n")


def near_words(queries: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of a query and a word that differ by exactly one letter inserted, deleted or replaced."""
    both = np.array([*queries, *words])
    letters = both.view(np.uint32).reshape(len(both), -1)
    signs, codes = np.unique(np.append(letters.ravel(), 0), return_inverse=True)  # code 0 is the place behind a word's end
    codes = codes[:-1].reshape(letters.shape)
    asked, indexed = codes[: len(queries)], codes[len(queries) :]
    width = -(-len(words) // 64) * 64
    indexed = np.pad(indexed, ((0, width - len(words)), (0, 3)))

    def bitsets(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        """For each value of `of` the set of words that have it in `values`."""
        return np.packbits(values == of[:, None], axis=1, bitorder="little").view(np.uint64)

    alphabet = np.arange(len(signs))

    def at(position: int) -> np.ndarray:
        found = bitsets(indexed[:, position], alphabet)
        found[0] = 0
        return found

    lengths = (asked > 0).sum(axis=1)
    of_length = np.where(np.arange(width) < len(words), (indexed > 0).sum(axis=1), -1)
    shape = (len(queries), width // 64)
    same, found = np.full(shape, ~np.uint64(0)), np.zeros(shape, np.uint64)
    replaced, lacking, added = (np.zeros(shape, np.uint64) for _ in range(3))
    before, here, after = np.zeros((len(signs), shape[1]), np.uint64), at(0), at(1)
    for i in range(lengths.max(initial=0)):
        letter = asked[:, i]
        match, reaches = here[letter], np.bitwise_or.reduce(here)
        replaced = (replaced & match) | (same & reaches & ~match)
        lacking = (lacking & before[letter]) | same
        added = (added | same) & after[letter]
        same = same & match
        ended = np.flatnonzero(lengths == i + 1)
        if len(ended):
            shorter, equal, longer = bitsets(of_length, np.array([i, i + 1, i + 2]))
            found[ended] = (replaced[ended] & equal) | (lacking[ended] & shorter) | ((added[ended] | same[ended]) & longer)
        before, here, after = here, after, at(i + 2) if i + 2 < indexed.shape[1] else np.zeros_like(after)
    rows, cells = np.nonzero(found)
    hits, bits = np.nonzero(np.unpackbits(found[rows, cells].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return rows[hits], cells[hits] * 64 + bits


def _blocks(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Words in blocks for one index, with the place of each block's first."""
    step = max(64, INDEXED * 16 // max(16, *map(len, words)))
    return ((k, words[k : k + step]) for k in range(0, len(words), step))


def _pairs_within(keys: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs among the words of each key; words of several keys share an index."""
    opens = np.append(True, keys[1:] != keys[:-1])
    group = np.cumsum(opens) - 1
    shared = np.flatnonzero(np.bincount(group)[group] > 1)  # a word alone has no pair
    if not len(shared):
        return
    group = group[shared]
    letters = np.cumsum(np.maximum(16, np.fromiter(map(len, words[shared]), np.int64)))
    tile = (letters // (16 * INDEXED))[np.searchsorted(group, group)]  # that of the group's first word
    limits = np.flatnonzero(np.diff(tile, prepend=-1, append=-1))
    for start, end in zip(limits[:-1], limits[1:]):
        part = words[shared[start:end]].tolist()
        for i, queries in _blocks(part):
            for j, indexed in _blocks(part):
                a, b = near_words(queries, indexed)
                yield shared[start + i + a], shared[start + j + b]


def _find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs from words sorted by key; a key's words may be spread over batches."""
    held: list[pa.RecordBatch] = []

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        words, counts = np.array(rows.column("word").to_pylist(), dtype=object), np.asarray(rows.column("n"))
        found = list(_pairs_within(np.asarray(rows.column("key")), words))
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ([], [])))
        return pa.record_batch([pa.array(words[a], pa.string()), pa.array(words[b], pa.string()), pa.array(counts[b])], names=["word", "near", "near_n"])

    for batch in batches:
        keys = np.asarray(batch.column("key"))
        if not len(keys):
            continue
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if held and (last or keys[0] != held[-1].column("key")[-1].as_py()):
            yield pairs(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield pairs(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield pairs(pa.Table.from_batches(held))


def near_pairs(counted: DataFrame) -> DataFrame:
    """`word`, `near` and `near_n` for each near word of each word of `counted(word, n)`."""
    dealt = _dealt(counted).repartition("key").sortWithinPartitions("shorter", "key").select("key", "word", "n")
    found = dealt.mapInArrow(_find_pairs, "word string, near string, near_n long")
    return found.repartition("word").dropDuplicates(["word", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form: where the forms end.

    A form is many times as frequent as its word, so the steps double only a few times.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ways = further.select("word", "root")
        if further.where("moved").isEmpty():
            return ways


def spelling_variants(counted: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual form of each word of `counted(word, n)`, which holds every word once.

    n_near is the number of near words, `form` the most frequent of them (ties: the smallest in
    code-point order) if it is at least `ratio` times as frequent as the word, else null, and
    `root` the last word reached from form to form, or the word itself.
    """
    counted = stored(counted.select("word", "n").where("word is not null"), "words")
    near = near_pairs(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = counted.join(near, "word", "left").withColumn("usual", -F.col("best.less") >= ratio * F.col("n"))
    judged = stored(
        judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("usual"), F.col("best.near")).alias("form"), F.when(F.col("usual"), -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
