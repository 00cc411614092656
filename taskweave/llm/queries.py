"""The operators applied to the whole tables of a corpus folder.

Each function takes the session and the folder that holds `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.llm import (
    backtrack_bpe,
    byte_bpe,
    graph_search,
    ngram_join,
    packing,
    repeated_text,
    token_alignment,
    token_files,
    toxicity,
    url_rules,
    vector_dedup,
)


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that each document's five-word shingles link it to."""
    return ngram_join.similar_groups(corpus_table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(corpus_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files written for the corpus."""
    return token_files.written_token_index(corpus_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return graph_search.nearest_neighbours(corpus_table(spark, tables_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model trained on the labels that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    return toxicity.score(docs, toxicity.fit(docs, corpus_table(spark, tables_dir, "labels")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL and its aliases."""
    return url_rules.judge_urls(corpus_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences that the documents are packed into."""
    return packing.pack_documents(corpus_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of every embedding."""
    return vector_dedup.near_duplicates(corpus_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    found = repeated_text.remove_repeats(corpus_table(spark, tables_dir, "documents"))
    n_bytes = F.octet_length("kept") + F.col("n_removed")
    return found.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def backtracked_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids, found by backtracking over longest matches, and of the text decoded from them."""
    return backtrack_bpe.round_trip_digests(corpus_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return token_alignment.alignment_digests(corpus_table(spark, tables_dir, "documents"))
