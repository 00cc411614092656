"""Erased owners are found nowhere in the stored files, and everything else stays."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from taskweave import schemas, storage
from taskweave.plans import erasure, jobs
from taskweave.plans.defaults import ERASED_OWNERS
from taskweave.sources import tables
from tests.compare import assert_same_rows, spark_rows


def _body(spark, text, owners=(2,)):
    return spark.createDataFrame([(text,)], "body string").select(erasure.erased_body(F.col("body"), list(owners))).first()[0]


def test_bodies_change_in_the_owner_only(spark):
    # Made-up records; the second holds text that looks like an owner, and odd characters.
    def record(i, email, name, **more):
        return {"id": 2, "title": 'says "owner": {"id": 2, "email": "x@example.com"} } \\', "owner": {"id": i, "email": email, "full_name": name} | more, "project": {"id": 2, "email": "p"}}

    records = [record(2, 'a"}b@example.com', "Ann \\ {B}"), record(22, "c@example.com", "Cee"), record(2, None, None, extra=1)]
    whole = json.dumps({"next": None, "results": records})
    expected = json.dumps({"next": None, "results": [record(2, "erased", None), records[1], record(2, "erased", None, extra=1)]})
    assert _body(spark, whole) == expected == _body(spark, expected)
    assert _body(spark, None) is None and _body(spark, "") == "" and _body(spark, "<html>") == "<html>"
    other_order = '{"results": [{"owner": {"email": "a@example.com", "id": 2, "full_name": "Ann"}}]}'
    assert _body(spark, other_order) == '{"results": [{"owner": {"email": "erased", "id": 2, "full_name": null}}]}'
    start = whole.index('"owner": {"id": 2, "email": "a')
    for end in range(start, start + 90):  # cut short at every place
        left = _body(spark, whole[:end])
        assert "@example.com" not in left[start:] and "Ann" not in left and left[:start] == whole[:start]
    assert "a@ex" not in _body(spark, '{"results": [{"owner": {"email": "a@ex')


def test_no_stored_file_holds_an_erased_value(spark, tables_dir, duck, monkeypatch):
    folders = []
    new_run_folder = storage.new_run_folder
    monkeypatch.setattr(storage, "new_run_folder", lambda *args: folders.append(new_run_folder(*args)) or folders[-1])
    found = jobs.erase_owner_data(spark, tables_dir)
    assert_same_rows(found, duck, erasure.ERASE_OWNER_DATA_SQL.format(owners=", ".join(map(str, ERASED_OWNERS))))

    original = tables.landed_tasks(spark, tables_dir)
    owners = original.where(F.col("owner.id").isin(*ERASED_OWNERS)).select("owner.email").distinct().collect()
    emails = {r["email"] for r in owners}
    assert emails
    files = 0
    for folder in folders:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
        for row in listed.select("path").collect():
            text = str(pq.read_table(row["path"].removeprefix("file:"), partitioning=None).to_pydict())
            files += 1
            assert not [e for e in emails if e in text]
    assert files > 50

    stored = tables.read_table(spark, folders[0], "landed_tasks", schemas.LANDED_TASKS)
    key = ["run_date", "id", "title", "status", "owner.id", "updated_at"]
    assert sorted(spark_rows(stored.select(*key)), key=str) == sorted(spark_rows(original.select(*key)), key=str)
    kept = ~F.col("owner.id").isin(*ERASED_OWNERS)
    assert sorted(spark_rows(stored.where(kept).select(*original.columns)), key=str) == sorted(spark_rows(original.where(kept)), key=str)


def test_rewritten_days_have_one_file_each(spark):
    fields = {"run_date": "date_add(DATE'2024-01-01', CAST(id % 5 AS INT))", "body": """'{"owner": {"id": 2, "email": "a@example.com"}}'"""}  # made up
    columns = [F.expr(fields.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in schemas.API_RESPONSES]
    folder = storage.new_run_folder(spark, "test_erasure")
    spark.range(400).repartition(8).select(*columns).write.partitionBy("run_date").parquet(tables.table_path(folder, "api_responses"))
    erasure._rewrite(spark, folder, "api_responses", "body", lambda rows: rows.withColumn("body", erasure.erased_body(F.col("body"), [2])))
    stored = tables.read_table(spark, folder, "api_responses", schemas.API_RESPONSES)
    assert stored.where("body LIKE '%erased%'").count() == 400
    assert len(stored.inputFiles()) == 5
