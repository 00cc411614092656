"""Idempotent sinks for micro-batches.

`KeyedUpsertLog` keeps the newest row per key: every micro-batch of an
update-mode aggregation (which carries the full, current value of each
group it touched) is written to its own `batch_id=<n>` folder with a path
overwrite, so replaying a batch after a failure rewrites the same folder
instead of appending twice.  Reading resolves each key to the row of its
highest batch id, one aggregation on the key.

The log grows by one folder per micro-batch that changed something.
`compact` folds it: it writes the current state to a new base folder and
then appends a commit marker naming that folder and the last batch it
holds.  Reads start from the newest committed base and add only the later
batch folders (the batch id is a partition column, so older folders are
pruned, not read); a fold that fails before its marker is simply ignored.
Older batch and base folders stay on storage for a retention job to remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH_FOLDER = re.compile(r"/batch_id=(\d+)/")


class KeyedUpsertLog:
    def __init__(self, path: str, keys: list[str], schema: T.StructType):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/updates/batch_id={batch_id}"
        )

    def _updates(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return spark.read.schema(schema).parquet(f"{self.path}/updates")

    def committed_base(self, spark: SparkSession) -> tuple[int, str] | None:
        """(last batch id, folder) of the newest committed base, if any."""
        try:
            marks = spark.read.schema("upto long, folder string").parquet(f"{self.path}/base_commits")
        except AnalysisException:
            return None
        newest = marks.agg(F.max_by(F.struct("upto", "folder"), F.col("upto")).alias("m")).first()["m"]
        return None if newest is None else (newest["upto"], newest["folder"])

    def _log(self, spark: SparkSession) -> DataFrame:
        log = self._updates(spark)
        base = self.committed_base(spark)
        if base is None:
            return log
        upto, folder = base
        rows = spark.read.schema(self.schema).parquet(folder).withColumn("batch_id", F.lit(upto).cast("long"))
        return log.where(F.col("batch_id") > F.lit(upto)).unionByName(rows)

    def compact(self, spark: SparkSession, min_batches: int = 32) -> bool:
        """Fold the log into a new base once `min_batches` batch folders have
        arrived since the last base; returns whether it folded.

        Batch folders are counted from the file listing, not by reading rows.
        Call it between runs of the stream, never while a batch is written.
        """
        base = self.committed_base(spark)
        upto = -1 if base is None else base[0]
        listed = {int(m.group(1)) for f in self._updates(spark).inputFiles() if (m := _BATCH_FOLDER.search(f))}
        batches = {b for b in listed if b > upto}
        if len(batches) < min_batches:
            return False
        newest = max(batches)
        folder = f"{self.path}/base/upto={newest}-{uuid.uuid4().hex}"
        self.current(spark).write.mode("errorifexists").parquet(folder)
        mark = spark.createDataFrame([(newest, folder)], "upto long, folder string")
        mark.write.mode("append").parquet(f"{self.path}/base_commits")
        return True

    def current(self, spark: SparkSession) -> DataFrame:
        log = self._log(spark)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        )
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
            *self.schema.fieldNames()
        )


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now through `handler`, then stop.

    Progress is kept in `checkpoint`; calling again resumes after the last
    committed batch.  A scheduler (or a long-running `processingTime`
    trigger) calls this repeatedly as new files land.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
