"""Declared schemas: every boundary reads and writes with these, never inference
(except where a resource is explicitly typed by inference, see sources.pages)."""

from pyspark.sql import types as T

OWNER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ]
)

PROJECT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

# One task record as the API returns it.
TASK_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("due_date", T.StringType()),
        T.StructField("owner", OWNER),
        T.StructField("project", PROJECT),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

# A landed task extract: the record plus the run day and landing time.
LANDED_TASKS = T.StructType(
    [T.StructField("run_date", T.DateType()), T.StructField("landed_at", T.TimestampType())]
    + TASK_RECORD.fields
)

LANDED_PROJECTS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("archived_at", T.StringType()),
    ]
)

API_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("resource", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Answers of a list that is held together by the pages' next links alone.
API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("start_url", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The page envelope; records stay raw JSON text until typed per resource.
PAGE_ENVELOPE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("next", T.StringType()),
        T.StructField("previous", T.StringType()),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)

# Current-state tasks table, in stored column order; sort key id.
RAW_TASKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("owner_email", T.StringType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
RAW_TASKS_COLUMNS = [f.name for f in RAW_TASKS.fields]
RAW_TASKS_SORT_KEY = ["id"]
# Columns the current-state table never stores as null.
RAW_TASKS_REQUIRED = [
    "id",
    "title",
    "description",
    "status",
    "owner_id",
    "owner_email",
    "created_at",
    "updated_at",
]

# Daily snapshot table, in stored column order; partitioned by snapshot_date.
DAILY_SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("owner_email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("task_count", T.LongType()),
        T.StructField("overdue_count", T.LongType()),
    ]
)
DAILY_SNAPSHOT_COLUMNS = [f.name for f in DAILY_SNAPSHOT.fields]
DAILY_SNAPSHOT_SORT_KEY = ["snapshot_date", "project_id", "owner_id", "status"]
DAILY_SNAPSHOT_GROUP_KEY = ["project_id", "project_name", "owner_id", "owner_email", "status"]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
