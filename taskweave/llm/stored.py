"""Intermediate tables, written once and read back.

A written table cuts a long plan, is computed once however often it is read,
and survives lost executors, because it lies in the session's shared folder.
Spark deletes the shuffle files behind it once the driver's garbage collector has found
them unused, which takes two collections; without them long jobs pile these files up.
Steps that follow each other within SECONDS_BETWEEN share one such clean-up.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from taskweave.storage import new_run_folder


SECONDS_BETWEEN = 4
_last_cleaned = 0.0


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table of this run."""
    spark, path = df.sparkSession, new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    _clean_up(spark)
    return spark.read.schema(df.schema).parquet(path)


def _clean_up(spark: SparkSession) -> None:
    global _last_cleaned
    if time.monotonic() - _last_cleaned < SECONDS_BETWEEN:
        return
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.1)  # the first collection's finds are queued in the background
    _last_cleaned = time.monotonic()
