"""The keyed, closed-form batch apply against a sequential replay in Python."""

import decimal
import re

import duckdb
import pytest

from registrar import jobs

STATUSES = {"enrolled", "completed", "dropped"}
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def _grade(text):
    if text is None:
        return True, None
    t = text.strip(" ")
    if not PLAIN.match(t):
        return False, None
    value = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    if abs(value) > decimal.Decimal("999.99"):
        return False, None
    return True, value


def _replay(folder):
    con = duckdb.connect()
    enr = con.execute(
        f"SELECT DISTINCT enrollment_id, offering_id, student_id, status, final_grade FROM '{folder}/enrollments.parquet'"
    ).fetchall()
    students = {r[0] for r in con.execute(f"SELECT student_id FROM '{folder}/students.parquet'").fetchall()}
    offerings = {r[0] for r in con.execute(f"SELECT offering_id FROM '{folder}/course_offerings.parquet'").fetchall()}
    reqs = con.execute(
        f"SELECT request_id, batch_id, request_kind, offering_id, student_id, status, grade_text FROM '{folder}/registration_requests.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1"
    ).fetchall()
    rows = {r[0]: list(r) for r in enr}
    next_id = max([r[0] for r in enr], default=0)
    valid = []
    for rid, batch, kind, off, stu, status, gtext in reqs:
        norm = (status or "").strip(" ").lower() if status is not None else None
        ok, grade = _grade(gtext)
        if stu is None or stu not in students or off not in offerings or norm not in STATUSES or not ok:
            continue
        valid.append((batch, rid, kind, off, stu, norm, grade))
    valid.sort()
    batches = sorted({v[0] for v in valid})
    for b in batches:
        items = [v for v in valid if v[0] == b]
        kind = items[0][2]
        if kind == "upsert":
            keys = [(v[3], v[4]) for v in items]
            if len(keys) != len(set(keys)):
                continue
        for _, rid, _, off, stu, status, grade in items:
            matching = [r for r in rows.values() if r[1] == off and r[2] == stu]
            if kind == "insert":
                if not matching:
                    next_id += 1
                    rows[next_id] = [next_id, off, stu, status, grade]
            else:
                if matching:
                    for r in matching:
                        r[3], r[4] = status, grade
                else:
                    next_id += 1
                    rows[next_id] = [next_id, off, stu, status, grade]
    return sorted(tuple(r) for r in rows.values())


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_batch_apply_matches_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _replay(folder)
    got = sorted(
        (r.enrollment_id, r.offering_id, r.student_id, r.status, r.final_grade)
        for r in jobs.registration_batch_apply(spark, folder).collect()
    )
    assert len(got) == len(want)
    assert got == want


def test_stepwise_apply_resumes_without_repeating_batches(spark, sf0001, tmp_path):
    from registrar.plans import requests
    from registrar.sources.parquet import read_tables

    t = read_tables(spark, sf0001)
    state = str(tmp_path / "state")
    first = requests.apply_batches_resumable(t, state, batches_per_step=70)
    again = requests.apply_batches_resumable(t, state, batches_per_step=70)
    assert again == first
    progress = spark.read.json(f"{state}/progress").orderBy("step").collect()
    assert [r.step for r in progress] == list(range(1, len(progress) + 1))
    stepwise = sorted(tuple(r) for r in spark.read.parquet(first).collect())
    whole = sorted(tuple(r) for r in requests.registration_batch_apply(t).collect())
    assert stepwise == whole
