"""Token ids of a corpus in ORC files, in the order of the documents' ids.

ORC stores the ids with integer run-length encoding.  Each stripe carries a row index
and a Bloom filter on doc_id, so a reader finds a document by metadata, and stripes are
read in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskweave.llm.chunk_encoder import encoder
from taskweave.llm.stored import stored
from taskweave.storage import new_run_folder

END_ID = 1
SCHEMA = "doc_id long, ids array<int>"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text, append `end_id`, and write doc_id and ids to a new folder in ascending order of doc_id.

    A null or empty text has the end id only; rows without a doc_id come first.  Other
    columns are ignored.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [ids + end for ids in encoder(definition).encode(t.as_py() for t in batch.column("text"))]
            limits = np.cumsum([0] + [len(p) // 4 for p in parts])
            ids = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"))
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(limits, pa.int32()), ids)], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SCHEMA)
    index = {"orc.create.index": "true", "orc.row.index.stride": "1000", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}
    ordered.write.options(**index).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and ids; filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema(SCHEMA).orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.asarray(v.values).astype("<u4").tobytes() for v in batch.column("ids")]
        sizes, sums = pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64())
        yield pa.record_batch([batch.column("doc_id"), batch.column("file"), sizes, sums], names=["doc_id", "file", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: `start` (ids of all documents before it), n_tokens and the CRC-32 of its ids.

    Positions are summed within each file; what comes before a file is summed over the
    list of files.  Rows that repeat a doc_id follow each other.
    """
    rows = read_token_files(spark, path).withColumn("file", F.input_file_name())
    rows = stored(rows.mapInArrow(_checksums, "doc_id long, file string, n_tokens long, ids_crc32 long"), "token_counts")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    in_order = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(in_order), F.lit(0)).alias("offset"))
    in_file = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    return placed.join(files, "file").select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def written_token_index(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of `docs` to the session's shared folder and index what they hold."""
    path = new_run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_path)
    return token_file_index(docs.sparkSession, path)
