"""Each pipeline step on its own, against check SQL on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from taskweave import schemas
from taskweave.operators import snapshot as S
from taskweave.plans import building_blocks as B
from taskweave.plans.defaults import REPORT_DAY
from tests.compare import assert_same_rows
from tests.conftest import duck_for

DAY = REPORT_DAY.isoformat()

CASES = [
    (B.parquet_scan, B.PARQUET_SCAN_SQL),
    (B.flatten_owner, B.FLATTEN_OWNER_SQL),
    (B.flatten_project_sentinel, B.FLATTEN_PROJECT_SENTINEL_SQL),
    (B.flatten_project_nullable, B.FLATTEN_PROJECT_NULLABLE_SQL),
    (B.parse_due_date, B.PARSE_DUE_DATE_SQL),
    (B.parse_timestamps, B.PARSE_TIMESTAMPS_SQL),
    (B.project_label, B.PROJECT_LABEL_SQL),
    (B.conform_to_table, S.RAW_TASKS_SQL),
    (B.empty_input, B.EMPTY_INPUT_SQL),
    (B.clustered_write, S.DAILY_TASK_SNAPSHOT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn, sql", CASES, ids=IDS)
def test_matches_sql(spark, tables_dir, duck, fn, sql):
    assert_same_rows(fn(spark, tables_dir), duck, sql.format(day=DAY))


@pytest.mark.parametrize("fn, sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(fn(spark, odd), duck_for(odd), sql.format(day=DAY))


def test_empty_input_keeps_the_snapshot_columns(spark, tables_dir):
    df = B.empty_input(spark, tables_dir)
    assert df.columns == schemas.DAILY_SNAPSHOT_COLUMNS
    assert df.count() == 0
