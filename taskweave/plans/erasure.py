"""Erasing owners' emails and names from everything that is stored, keeping every id and total.

The values sit in four places: the landed task records, the recorded page bodies (raw JSON,
some of it cut short), the answers of linked lists, and the snapshot table.  Each is searched
by run day, and only days that hold such a value are rewritten.  The new rows are written to a
run folder first and then replace the day's files, so no file with the old values remains,
and a stop in between loses no row.  A second run finds nothing to change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave import schemas
from taskweave.plans.warehouse import Warehouse
from taskweave.sources.tables import read_table, table_path
from taskweave.storage import written

ERASED = "erased"
STORED = {"landed_tasks": schemas.LANDED_TASKS, "api_pages": schemas.API_PAGES, "api_responses": schemas.API_RESPONSES}

# JSON text; a string may be cut off by the end of the body.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+(?:"|\\?$)'
_OWNER = r'"owner"\s*:\s*\{'
_OWNER_OBJECT = rf'^{_OWNER}(?:[^"}}]++|{_STRING})*+'


def _erased_in_object(text: Column, owners: list[int]) -> Column:
    """Text that starts with an owner object, the email and name in that object replaced if it is one of `owners`.

    An object cut off before its id may be anyone's, so its values go too.
    """
    found = F.regexp_extract(text, _OWNER_OBJECT, 0)
    changed = F.regexp_replace(found, rf'("email"\s*:\s*)(?:{_STRING}|null)', f'$1"{ERASED}"')
    changed = F.regexp_replace(changed, rf'("full_name"\s*:\s*)(?:{_STRING})', "$1null")
    owner = F.regexp_extract(found, r'"id"\s*:\s*([0-9]+)', 1)
    return F.when(owner.isin(["", *map(str, owners)]), F.concat(changed, F.substr(text, F.length(found) + 1))).otherwise(text)


def erased_body(body: Column, owners: list[int]) -> Column:
    """A page body with the owners' emails and names replaced; everything else stays as it is, letter by letter."""
    parts = F.split(body, f"(?={_OWNER})")
    return F.array_join(F.transform(parts, lambda part: F.when(part.rlike(f"^{_OWNER}"), _erased_in_object(part, owners)).otherwise(part)), "")


def erased_tasks(tasks: DataFrame, owners: list[int]) -> DataFrame:
    """Landed tasks with the owners' email set to `erased` and their name to null."""
    blank = F.col("owner").withField("email", F.lit(ERASED)).withField("full_name", F.lit(None).cast("string"))
    return tasks.withColumn("owner", F.when(F.col("owner.id").isin(owners), blank).otherwise(F.col("owner")))


def erased_snapshots(snapshots: DataFrame, owners: list[int]) -> DataFrame:
    """Snapshot rows with the owners' email set to `erased`; rows that only the email told apart become one."""
    theirs = F.coalesce(F.col("owner_id").isin(owners), F.lit(False))
    key = [c for c in schemas.DAILY_SNAPSHOT_COLUMNS if c not in ("owner_email", "task_count", "overdue_count")]
    merged = snapshots.where(theirs).groupBy(*key).agg(F.sum("task_count").alias("task_count"), F.sum("overdue_count").alias("overdue_count"))
    return snapshots.where(~theirs).unionByName(merged.withColumn("owner_email", F.lit(ERASED))).select(*snapshots.columns)


def _days(rows: DataFrame, day: str) -> list:
    return [r[day] for r in rows.select(day).distinct().collect()]


def _rewrite(spark: SparkSession, folder: str, name: str, column: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the run days of a stored table on which `change` alters `column`."""
    stored = read_table(spark, folder, name, STORED[name])
    before = change(stored.withColumn("_before", F.col(column)))
    days = _days(before.where(~F.col("_before").eqNullSafe(F.col(column))), "run_date")
    if days:
        changed = written(change(stored.where(F.col("run_date").isin(days))), "erased")
        # Writing by day sorts all rows of a partition, so partitions get a bounded size and few days each.
        changed.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(table_path(folder, name))


def erase_owners(warehouse: Warehouse, folder: str, owners: list[int]) -> None:
    """Erase the owners' emails and names from the snapshot table and from the tables of `folder`.

    These are datasets partitioned by run_date, named as `STORED` says.  Ids without rows are no error.
    """
    spark = warehouse.spark
    _rewrite(spark, folder, "landed_tasks", "owner", lambda rows: erased_tasks(rows, owners))
    for name in ("api_pages", "api_responses"):
        _rewrite(spark, folder, name, "body", lambda rows: rows.withColumn("body", erased_body(F.col("body"), owners)))
    snapshots = warehouse.snapshots()
    days = _days(snapshots.where(F.col("owner_id").isin(owners) & ~F.col("owner_email").eqNullSafe(F.lit(ERASED))), "snapshot_date")
    if days:
        warehouse.replace_snapshot_days(written(erased_snapshots(snapshots.where(F.col("snapshot_date").isin(days)), owners), "erased"))


# Check SQL (DuckDB) for the snapshot table afterwards.
ERASE_OWNER_DATA_SQL = """
SELECT * FROM snapshot_history WHERE owner_id NOT IN ({owners}) UNION ALL
SELECT snapshot_date, project_id, project_name, owner_id, 'erased', status, sum(task_count)::BIGINT, sum(overdue_count)::BIGINT
FROM snapshot_history WHERE owner_id IN ({owners}) GROUP BY snapshot_date, project_id, project_name, owner_id, status
"""
