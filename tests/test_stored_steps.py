"""Steps that store a small result, so that large tables are not sorted or shuffled for it again."""

from datetime import datetime

import pytest

from registrar.plans import cleaning, quality, requests
from registrar.schema import CORE_TABLES, FOREIGN_KEYS
from registrar.sources.parquet import Tables, from_rows


@pytest.fixture(scope="module")
def tables(spark):
    at = datetime(2026, 9, 1)
    rows = dict.fromkeys(CORE_TABLES, ()) | {
        "students": [(1, "Ann", "Lee", "a", at)],
        "course_offerings": [(10, 1, 1, 1, 9)],
        "enrollments": [(1, 10, 1, "enrolled", None), (1, 10, 1, "enrolled", None), (2, 10, 1, "dropped", None), (3, 10, 7, "enrolled", None)],
        "registration_requests": [(1, 5, "upsert", at, at, 10, 1, "completed", "80", "web"), (2, 5, "upsert", at, at, 10, 9, "enrolled", None, "web")],
    }
    return Tables(spark, frames={name: from_rows(spark, name, r) for name, r in rows.items()})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_missing_references_are_stored(tables):
    fk = next(fk for fk in FOREIGN_KEYS if (fk.child, fk.column) == ("enrollments", "student_id"))
    missing = quality.missing_references(tables, fk)
    assert [r.missing_id for r in missing.collect()] == [7]
    assert "Join" not in _plan(missing)


def test_judged_rows_are_stored(tables):
    judged = cleaning.judge_rows(tables, "enrollments", tables)
    assert sorted((r.enrollment_id, r._reason or "") for r in judged.collect()) == [(1, ""), (1, "repeated"), (2, "repeated"), (3, "orphaned")]
    assert "Exchange" not in _plan(judged)


def test_an_upsert_sorts_no_whole_table(tables):
    changed = requests.upsert_enrollments(tables)
    assert sorted((r.enrollment_id, r.student_id, r.status, r.change) for r in changed.collect()) == [
        (1, 1, "completed", "updated"), (2, 1, "completed", "updated"), (4, 9, "enrolled", "inserted"),
    ]
    assert "SortAggregate" not in _plan(changed)
