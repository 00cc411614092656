"""Token ids against the reference encoders of the vocabularies, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taskweave.llm import byte_bpe, token_files
from taskweave.llm.chunk_encoder import ChunkEncoder

TEXTS = [
    "", None, "plain words and more words", "  two  spaces\n\n\nlines \n x\n", "tab\t\tand\t word  nbsp", "don't we'll 'tis ''s 12345 67",
    "-" * 23 + " " + "=" * 41 + " aaaaaaaaaaa", "Übergröße çà naïve 漢字かな 🙂🙂 ́x", "\x1c\x1d odd \x85 controls\r\n", "<|endoftext|> <|startoftext|>x", "x" * 5000,
]


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(byte_bpe.default_ranks())


@pytest.fixture(scope="module")
def reference(tokens):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


@pytest.fixture(scope="module")
def own(tokens):
    return ChunkEncoder(Tokenizer.from_str(byte_bpe.tokenizer_of(tokens)))


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet="ab -=.\n\t'sé漢1"), st.text(alphabet="a-=* ")))
def test_ids_equal_the_reference_encoder(own, reference, text):
    assert np.frombuffer(next(own.encode([text])), "<u4").tolist() == reference.encode_ordinary(text)


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def word_encoder(word_tokenizer):
    return ChunkEncoder(word_tokenizer)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet="aB ,.!'\n\t\0\x01sé漢1İΣ\u0301\u0958"), st.sampled_from(["Stop, <|endoftext|>, now.", "İ, क़. É, x!?"])))
def test_word_ids_equal_the_reference_encoder(word_encoder, word_tokenizer, text):
    expected = word_tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(word_encoder.encode([text])), "<u4").tolist() == expected


def test_new_words_are_encoded_together(word_tokenizer):
    class Counting:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return word_tokenizer.encode_batch_fast(texts, **options)

    counting, text = Counting(), " ".join(f"word{i}," for i in range(3000))
    assert np.frombuffer(next(ChunkEncoder(counting).encode([text])), "<u4").tolist() == word_tokenizer.encode(text).ids
    assert counting.texts < 20


def test_digests(spark, reference, tables_dir):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "repeated", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = sorted(map(tuple, byte_bpe.round_trip_digests(docs).collect()), key=str)
    expected = []
    for i, text, _ in rows:
        ids = reference.encode_ordinary(text or "")
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == sorted(expected, key=str)
    corpus = spark.read.parquet(f"{tables_dir}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    for row in byte_bpe.round_trip_digests(corpus).collect():
        ids = np.array(reference.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())


def test_offsets_and_split_characters(spark, tokens):
    text = "naïve 漢字 🙂 end"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r.tokens for r in byte_bpe.encode_with_offsets(docs, tokens).collect()}
    assert rows[2] == []
    assert rows[1][0].start == 0 and rows[1][-1].end == len(text)
    ids = np.array([t.id for t in rows[1]])
    assert "".join(byte_bpe.token_texts(ids, tokens)) == text
    for t in rows[1]:
        if b"\xff" not in tokens[t.id] and tokens[t.id].decode("utf-8", "ignore").encode() == tokens[t.id]:
            assert text[t.start : t.end] == tokens[t.id].decode()


def test_token_files(spark):
    rows = [(i * 7 % 11, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, "repeated id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows]
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    ids.sort(key=lambda r: (r[0] is not None, r[0] or 0, len(r[1]), crc(r[1])))
    expected, start = [], 0
    for i, own in ids:
        expected.append((i, start, len(own), crc(own)))
        start += len(own)
    found = sorted(map(tuple, token_files.written_token_index(docs).collect()), key=lambda r: r[1])
    assert found == expected


def test_empty_tables(spark, tokens):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.round_trip_digests(docs).collect() == []
    assert token_files.written_token_index(docs).collect() == []
