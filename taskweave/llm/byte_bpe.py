"""Byte-level BPE: texts to token ids with offsets, and ids back to bytes.

The tokenizers library works on characters, so every byte stands for one printable
character.  A vocabulary of ranked byte strings becomes a model of that library: two
neighbours may be merged whenever their concatenation is in the vocabulary, lowest
rank first.  Decoding reverses the byte table.  A character's bytes can be spread over
several tokens; `token_texts` gives it to the token that completes it.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from taskweave.llm.chunk_encoder import encoder

# Contractions, words, numbers and signs (each with the space before it), then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next one from U+0100."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 string and rank a line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [token for _, token in sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)]


def tokenizer_of(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> str:
    """The definition of a byte-level BPE tokenizer whose token ids are the positions in `tokens`."""
    letters = byte_characters()
    names = ["".join(letters[b] for b in token) for token in tokens]
    vocab = {name: i for i, name in enumerate(names)}
    merges = [(name[:k], name[k:]) for name in names for k in range(1, len(name)) if name[:k] in vocab and name[k:] in vocab]
    tokenizer = Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer.to_str()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _ids(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(v.as_buffer(), dtype="<u4") if v.is_valid else np.zeros(0, dtype="<u4") for v in column)


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """doc_id and `ids`, the text's token ids packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  One row per input row; other columns are ignored.
    """
    definition = tokenizer_of(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(definition).encode(t.as_py() for t in batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """The rows of `encode` with `decoded`, the bytes that their ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (b"".join([tokens[i] for i in ids]) for ids in _ids(batch.column("ids")))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def token_offsets(ids: np.ndarray, tokens: list[bytes]) -> np.ndarray:
    """The first and the end character of each token in its text, a row a token.

    A token that holds only part of a character's bytes covers that whole character.
    """
    data = np.frombuffer(b"".join([tokens[i] for i in ids]), dtype=np.uint8)
    characters = np.cumsum((data & 0xC0) != 0x80)  # of each byte, from 1
    ends = np.cumsum([len(tokens[i]) for i in ids], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return np.stack([characters[starts] - 1, characters[ends - 1]], axis=1) if len(ids) else np.zeros((0, 2), dtype=np.int64)


def token_texts(ids: np.ndarray, tokens: list[bytes]) -> list[str]:
    """What each token adds to the text; a character split over tokens comes with its last one."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    parts = [decoder.decode(tokens[i]) for i in ids]
    return parts[:-1] + [parts[-1] + decoder.decode(b"", True)] if parts else []


def encode_with_offsets(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """doc_id and `tokens`: for each token its id, and its first and end character in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids in _ids(batch.column("ids")):
                offsets = token_offsets(ids, tokens)
                rows.append([{"id": i, "start": a, "end": b} for i, (a, b) in zip(ids.tolist(), offsets.tolist())])
            kind = pa.list_(pa.struct([("id", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "tokens"])

    return encode(docs, tokens).mapInArrow(run, "doc_id long, tokens array<struct<id int, start int, end int>>")


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document the number of its tokens, and SHA-256 digests of its ids and of the bytes decoded from them."""
    tokens = read_ranks(ranks_path or default_ranks())
    return decode(encode(docs, tokens), tokens).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
