"""Results do not depend on the session time zone: instants are read with their
offsets, and calendar days are taken in UTC."""

from __future__ import annotations

import pytest

from taskweave.operators import audits as A
from taskweave.operators import current_day as C
from taskweave.operators import history as H
from taskweave.operators import snapshot as S
from taskweave.plans import audits, history, reporting
from taskweave.plans.defaults import REPORT_DAY
from tests.compare import assert_same_rows

CASES = [
    (reporting.raw_tasks, S.RAW_TASKS_SQL),
    (reporting.stale_open_tasks, C.STALE_OPEN_TASKS_SQL),
    (audits.landing_lateness, A.LANDING_LATENESS_SQL),
    (history.completion_lag_by_project, H.COMPLETION_LAG_BY_PROJECT_SQL),
    (history.task_current_state, H.TASK_CURRENT_STATE_SQL),
]


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_a_far_zone(spark, tables_dir, duck, far_zone, fn, sql):
    assert_same_rows(fn(spark, tables_dir), duck, sql.format(day=REPORT_DAY.isoformat()))
