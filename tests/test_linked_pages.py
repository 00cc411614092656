"""Lists held together by next links: the recorded ones against check SQL, and made-up ones that break."""

from __future__ import annotations

import datetime as dt
import json

from taskweave import schemas, storage
from taskweave.plans import jobs, landing
from taskweave.sources import linked_pages
from tests.compare import assert_same_rows
from tests.conftest import duck_for

DAY = dt.date(2026, 8, 1)
AT = dt.datetime(2026, 8, 2)


def _answer(n, start, url, ids, nxt, status=200, day=DAY):
    """A made-up answer; `nxt` is left out of the body if it is ..."""
    body = {"count": 99, "results": [{"id": i, "title": f"Task {i}", "extra": 1} for i in ids]} | ({} if nxt is ... else {"next": nxt})
    return (n, day, start, url, AT, status, json.dumps(body))


def _land(spark, rows, root=None):
    root = root or storage.new_run_folder(spark, "test_linked")
    landed = landing.land_linked_tasks(spark, spark.createDataFrame(rows, schemas.API_RESPONSES).repartition(3), root)
    broken = spark.read.parquet(f"{root}/broken_lists").collect()
    found = sorted((r.run_date, r.start_url, r.page_index, r.position, r.id) for r in landed.collect())
    return found, {(r.run_date, r.start_url, r.broken_at, r.pages_read, r.reason) for r in broken}


def test_recorded_lists_match_sql(spark, tables_dir):
    duck = duck_for(tables_dir, ["api_responses"])
    assert_same_rows(jobs.linked_page_landing(spark, tables_dir), duck, linked_pages.LINKED_PAGE_LANDING_SQL)


def test_skipped_numbers_late_answers_copies_and_strays(spark):
    rows = [
        _answer(1, "a", "a", [1, 2], "a?page=2"),
        _answer(2, "a", "a?page=2", [0], None, status=502),
        _answer(9, "a", "a?page=2", [3], "a?page=7"),  # the good answer came late
        _answer(9, "a", "a?page=2", [3], "a?page=7"),
        _answer(3, "a", "a?page=7", [5, 5], ""),
        _answer(8, "a", "a?page=7", [4, 4], ""),  # newer than the one above
        _answer(4, "a", "a?page=5", [77], "a?page=7"),  # no link leads here
        _answer(5, "b", "b", [], ...),
    ]
    found, broken = _land(spark, rows)
    assert found == [(DAY, "a", 1, 0, 1), (DAY, "a", 1, 1, 2), (DAY, "a", 2, 0, 3), (DAY, "a", 3, 0, 4), (DAY, "a", 3, 1, 4)]
    assert broken == set()


def test_broken_lists_keep_their_day_from_landing(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(5)]
    rows = [
        _answer(1, "loop", "loop", [1], "2", day=days[0]), _answer(2, "loop", "2", [2], "3", day=days[0]), _answer(3, "loop", "3", [3], "2", day=days[0]),
        _answer(4, "fine", "fine", [4], None, day=days[0]),
        _answer(5, "gap", "gap", [5], "2", day=days[1]), _answer(6, "gap", "3", [6], None, day=days[1]),
        _answer(7, "none", "2", [7], None, day=days[2]),
        _answer(8, "self", "self", [8], "self", day=days[3]),
        _answer(9, "good", "good", [9], None, day=days[4]),
    ]
    found, broken = _land(spark, rows)
    assert found == [(days[4], "good", 1, 0, 9)]
    assert broken == {
        (days[0], "loop", "2", 3, "already read"), (days[1], "gap", "2", 1, "no good page"),
        (days[2], "none", "none", 0, "no good page"), (days[3], "self", "self", 1, "already read"),
    }


def test_long_list_and_second_landing(spark):
    root = storage.new_run_folder(spark, "test_linked")
    pages = [_answer(k, "p0", f"p{k}", [k], f"p{k + 1}" if k < 99 else None) for k in range(100)]
    found, _ = _land(spark, pages, root)
    assert [r[2:] for r in found] == [(k + 1, 0, k) for k in range(100)]
    other_day = _answer(500, "x", "x", [500], None, day=DAY + dt.timedelta(days=1))
    found, _ = _land(spark, [_answer(200, "p0", "p0", [200], None), other_day], root)
    assert [r[4] for r in found] == [200, 500]
    found, _ = _land(spark, [_answer(300, "p0", "p0", [], None)], root)
    assert found == []
    found, broken = _land(spark, [], root)
    assert (found, broken) == ([], set())
