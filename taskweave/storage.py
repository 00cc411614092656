"""Where jobs keep the tables they write.

A cluster names one shared folder for durable intermediate data in
`spark.checkpoint.dir`; every table, landing zone, stream checkpoint and
staging area of this library lives under it, so a lost executor never takes
a job's state with it.  Nothing is written to machine-local folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedFolderMissing(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise SharedFolderMissing(
            "set spark.checkpoint.dir to a folder every executor can reach before running jobs that write tables"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/taskweave/{kind}/{uuid.uuid4().hex}"


def new_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, kind: str) -> DataFrame:
    """`df` written to a fresh run folder and read back, so it is computed once and survives lost executors."""
    path = new_run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
