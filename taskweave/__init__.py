"""taskweave: Spark-native analytics for task-tracker data.

The library ingests paginated task and project extracts, lands them as
typed Parquet, maintains a current-state tasks table and a daily snapshot
table partitioned by day, and answers reporting and audit questions over
them.  Every operator is a DataFrame -> DataFrame function built from
Spark's own expressions, so Catalyst plans it and the cluster scales it.

Layout:
    functions/  column expressions shared by all operators
    sources/    readers for landed tables, the page log and the REST API
    operators/  transformations, aggregations and reports
    plans/      jobs over a folder of tables and the stored warehouse tables
    streaming/  Structured Streaming variants of landing and loading
"""

__version__ = "0.1.0"
