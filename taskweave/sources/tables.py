"""Readers for the tables of a sync folder.

A folder holds one Parquet dataset per table, named `<table>.parquet`.
Every read passes the declared schema, so empty or all-null inputs keep
their types and no inference job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskweave import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def landed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_tasks", schemas.LANDED_TASKS)


def landed_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_projects", schemas.LANDED_PROJECTS)


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_history", schemas.DAILY_SNAPSHOT)


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages", schemas.API_PAGES)


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses", schemas.API_RESPONSES)
