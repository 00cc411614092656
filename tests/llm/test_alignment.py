"""Backtracking BPE and the alignment of two tokenizers, against the tokenizers themselves."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taskweave.llm import backtrack_bpe, token_alignment
from taskweave.llm.byte_bpe import byte_characters
from taskweave.llm.stored import stored

TEXTS = [
    "", None, "plain words and more", "  two  spaces\n\n\nlines \n x\n", "tab\t\tand\t word  nbsp", "don't we'll 'tis ''s 12345 67",
    "Übergröße çà naïve 漢字かな 🙂🙂 龘龘 ́x", "<|endoftext|> a<|endoftext|><|endoftext|> <s>x</s> <0x0A>", "x" * 5000, "a▁b c", "trail ", "trail  ",
    " lead", "\x1c\x1d odd \x85 controls\r\n", "\n", "   ", "nul\0 x", "word " * 50_000,
]
ROWS = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "plain words", "repeated id")]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(backtrack_bpe.default_tokenizer())


@pytest.fixture(scope="module")
def own():
    return backtrack_bpe.BacktrackingEncoder(backtrack_bpe.read_definition())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text(alphabet="ab -=.\n\t'sé漢1"), st.text(alphabet="a-=* "), st.sampled_from(["<|endoftext|>", " <|endoftext|>a"])), max_size=4))
def test_ids_equal_the_library(own, plain, texts):
    texts = [*texts, "".join(texts)]
    ids = own.encode(texts)
    assert ids.to_pylist() == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert own.decode(ids).to_pylist() == texts


def test_half_characters_decode_like_the_library(own, plain):
    ids = own.encode(["漢字 🙂"])[0].as_py()
    cut = backtrack_bpe.list_column(backtrack_bpe.np.array(ids[1:-1]), [len(ids) - 2])
    assert own.decode(cut).to_pylist() == [plain.decode(ids[1:-1], skip_special_tokens=False)]


def test_round_trip_digests(spark, plain, tables_dir):
    corpus = [(r.doc_id, r.text, "") for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    for rows in (ROWS, corpus):
        docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
        expected = []
        for i, text, _ in rows:
            ids = plain.encode(text or "", add_special_tokens=False).ids
            texts = (",".join(map(str, ids)), plain.decode(ids, skip_special_tokens=False))
            expected.append((i, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
        assert sorted(map(tuple, backtrack_bpe.round_trip_digests(docs).collect()), key=str) == sorted(expected, key=str)


def tokens_of(names, ids, text):
    """(id, first byte, end) of each token, or nothing if the tokens stand for another text."""
    tokens, end = [], 0
    for i in ids:
        tokens.append((i, end, end + len(names[i])))
        end += len(names[i])
    return tokens if b"".join(names[i] for i in ids) == text else []


def aligned_by_hand(rows):
    """The rows of `score_links`, by walking over the tokens of one text after the other."""
    path_a, path_b = token_alignment.default_tokenizers()
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    names_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in range(a.get_vocab_size())]
    names_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b.id_to_piece, range(len(b))))]
    found, counts = [], Counter()
    for doc_id, text in rows:
        data = (" " + text).encode() if text else b""
        tokens_a = tokens_of(names_a, a.encode(" " + text, add_special_tokens=False).ids, data) if text else []
        tokens_b = tokens_of(names_b, b.encode(text), data) if text else []
        tokens_a, tokens_b = (tokens_a, tokens_b) if tokens_a and tokens_b else ([], [])
        links, k = [], 0
        for i, start, end in tokens_a:
            while tokens_b[k][2] <= start:
                k += 1
            j = k
            while j < len(tokens_b) and tokens_b[j][1] < end:
                links.append((i, tokens_b[j][0]))
                j += 1
        cuts = sorted({t[2] for t in tokens_a} & {t[2] for t in tokens_b})
        groups = [[[str(i) for i, _, end in tokens if low < end <= high] for tokens in (tokens_a, tokens_b)] for low, high in zip([0, *cuts], cuts)]
        counts.update(set(links))
        found.append((doc_id, len(tokens_a), len(tokens_b), len(groups), links, ";".join("|".join(map(",".join, g)) for g in groups)))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(i, n_a, n_b, n, len(links), g, sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links)) for i, n_a, n_b, n, links, g in found]


def test_alignment(spark, small_dir):
    odd = [(i, None if t is None else t[:2000]) for i, t, _ in ROWS]
    corpus = [(r.doc_id, (r.text or "")[:3000]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    for rows in (odd, corpus):
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, a int").repartition(3)
        found = sorted(map(tuple, token_alignment.score_links(stored(token_alignment.align_tokens(docs), "aligned")).collect()), key=str)
        assert found == sorted(aligned_by_hand(rows), key=str)


def test_neighbouring_spaces(spark):
    texts = [" lead", " erthea", "one.  Two  three", "S  <  Ā", "a\n  b", "a \n b  c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_alignment.score_links(stored(token_alignment.align_tokens(docs), "aligned")).collect()
    assert sorted(map(tuple, found)) == aligned_by_hand(enumerate(texts))


def test_spans_that_cut_characters():
    # a character of three bytes in three tokens: A gives each the whole character, B only the last
    sizes = backtrack_bpe.np.array([2, 1, 1, 1, 4])
    for starts, ends in (([0, 2, 2, 2, 5], [2, 5, 5, 5, 9]), ([0, 2, 2, 2, 5], [2, 2, 2, 5, 9])):
        assert token_alignment.refined_ends(*map(backtrack_bpe.np.array, (starts, ends)), sizes).tolist() == [2, 3, 4, 5, 9]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert backtrack_bpe.round_trip_digests(docs).collect() == []
    assert token_alignment.alignment_digests(docs).collect() == []
