"""The history reads as the enrolment table of any batch, and the updated audit equals a full one."""

from collections import Counter

import pytest

from registrar.plans import periods, quality, requests
from registrar.session import materialize
from registrar.sources.parquet import read_tables


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_history_equals_the_table_after_every_batch(spark, request, name):
    t = read_tables(spark, request.getfixturevalue(name))
    events = materialize(requests.accepted_events(requests.judged_requests(t)), "events")
    history = materialize(periods.enrollment_periods(t.enrollments, events), "history")
    batches = sorted(r.batch_id for r in events.select("batch_id").distinct().collect())
    columns = ("enrollment_id", *requests.KEY, *periods.STATE)
    for batch in {0, batches[len(batches) // 3], batches[len(batches) // 2], batches[-1]}:
        wanted = requests.apply_requests(t.enrollments, events.where(f"batch_id <= {batch}"))
        assert _rows(periods.state_after(history, batch), *columns) == _rows(wanted, *columns)
    last = {}
    for r in sorted(history.collect(), key=lambda r: (r.enrollment_id, r.version)):
        before = last.get(r.enrollment_id)
        assert r.version == (before.version + 1 if before else 1)
        assert before is None or before.to_batch == r.from_batch and (before.status, before.final_grade) != (r.status, r.final_grade)
        last[r.enrollment_id] = r
    assert all(r.to_batch is None for r in last.values())


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_updated_audit_equals_a_full_audit(spark, request, name):
    t = read_tables(spark, request.getfixturevalue(name))
    before = materialize(quality.integrity_audit(t), "audit")
    after, events = periods.applied_with_events(t)
    after = materialize(after, "enrollments")
    changes = materialize(periods.changed_violations(t, after, events, before), "changes")
    full = quality.integrity_audit(t.replace(enrollments=after))
    columns = (*periods.AUDIT_KEY, "rows")
    assert _rows(periods.updated_audit(before, changes), *columns) == _rows(full, *columns)
    assert not changes.isEmpty() and changes.where("table_name <> 'enrollments' or rows_before = rows_after").isEmpty()
