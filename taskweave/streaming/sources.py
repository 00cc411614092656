"""Stream readers over the sync tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskweave import schemas

# A micro-batch takes files of this many bytes in all, or one larger file.
BATCH_BYTES = 256 << 20


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files of one table in a folder, as files arrive.

    By default a table is what is named `<table>.parquet`, be it a file or a
    folder of part files, and further parts such as `<table>-0001.parquet`, so
    several tables can share a landing folder; pass `file_glob="*.parquet"` for
    a folder holding one table.  Without `max_files_per_trigger` a micro-batch is
    limited by bytes, so a long backlog does not take more memory than a short one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(tables_dir)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def landed_task_stream(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return table_stream(spark, tables_dir, "landed_tasks", schemas.LANDED_TASKS, **kw)


def page_log_stream(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return table_stream(spark, tables_dir, "api_pages", schemas.API_PAGES, **kw)
