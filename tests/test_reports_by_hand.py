"""The reports on a tiny campus whose expected rows are worked out by hand.

Two terms start on the latest date, CS1 has two sections taught by namesakes, the
sessions of 101 and 102 touch, and the prerequisite edge is listed twice.
"""

import re
from datetime import date
from decimal import Decimal

import pytest

from registrar.plans import forecasting, history, reports, steps
from registrar.schema import CORE_TABLES
from registrar.sources.parquet import Tables, from_rows, write_snapshot

TERM = "2026 Fall"


@pytest.fixture(scope="module")
def campus(spark):
    day, grade = date(2026, 9, 1), Decimal
    rows = {
        "terms": [(1, "Summer", date(2025, 6, 1), day), (2, "Other", day, day), (3, TERM, day, day)],
        "instructors": [(1, "Ann Lee", "a"), (2, "Ann Lee", "b"), (3, "Bo Ray", "c")],
        "courses": [(10, "CS1", "Intro", 3), (11, "CS2", "Next", 4)],
        "course_offerings": [(90, 10, 1, 1, 9), (101, 10, 3, 1, 3), (102, 10, 3, 2, 2), (103, 11, 3, 3, 4), (104, 11, 3, 3, 2)],
        "schedule_sessions": [(1, 101, 1, 100, 200), (2, 102, 1, 200, 300), (3, 103, 1, 150, 250)],
        "students": [(k, f"F{k}", f"L{k}", f"e{k}", None) for k in (1, 2, 3)],
        "course_prerequisites": [(11, 10), (11, 10)],
        "enrollments": [
            (1, 101, 1, "enrolled", None), (2, 101, 2, "completed", grade("59.99")), (3, 102, 1, "enrolled", None),
            (4, 102, 2, None, None), (5, 103, 1, "enrolled", None), (6, 103, 3, "completed", grade("90")),
            (7, 103, 3, "dropped", None), (8, 90, 3, "completed", grade("60")), (9, 101, 3, "enrolled", None),
            (10, 101, 2, "enrolled", None),
        ],
    }
    return Tables(spark, frames={name: from_rows(spark, name, r) for name, r in rows.items()})


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_course_enrollment(campus):
    assert rows(reports.course_enrollment(campus)) == [(TERM, "CS1", "Intro", 6, 4, 1, 0), (TERM, "CS2", "Next", 3, 1, 1, 1)]


def test_instructor_workload_merges_namesakes(campus):
    assert rows(reports.instructor_workload(campus)) == [(TERM, "Bo Ray", 2, 8, 1), (TERM, "Ann Lee", 2, 6, 2)]


def test_grade_distribution(campus):
    d = Decimal
    assert rows(reports.grade_distribution(campus)) == [
        ("CS1", "Intro", 1, d("0.00"), 0, 0, 0, 0, 1, d("59.99")), ("CS2", "Next", 1, d("100.00"), 1, 0, 0, 0, 0, d("90.00")),
    ]


def test_prerequisite_violations_repeat_with_the_edge(campus):
    missing = (TERM, 1, "F1", "L1", "e1", "CS2", "Next", "CS1", "Intro")
    assert rows(reports.prerequisite_violations(campus)) == [missing, missing]


def test_copies_of_sessions_are_never_broadcast(campus):
    plan = steps.student_timetable(campus)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\w+Join", plan).group() == "SortMergeJoin"


def test_reports_never_broadcast_whole_tables(campus, spark, tmp_path):
    stored = Tables(spark, write_snapshot({n: campus[n] for n in CORE_TABLES}, str(tmp_path)))
    sent = {}
    for name in reports.REPORTS:
        plan = getattr(reports, name)(stored)._jdf.queryExecution().executedPlan().toString()
        keys = {"student_id", "course_id", "prereq_course_id", "instructor_id"}
        sent[name] = keys & set(re.findall(r"BroadcastHashJoin \[(\w+)#\w+\],", plan))
    assert not any(sent.values()), sent


def test_touching_sessions_do_not_conflict(campus):
    who = (TERM, 1, "F1", "L1", "e1", 1, "CS1", "CS2")
    assert rows(reports.schedule_conflicts(campus)) == [(*who, 100, 200, 150, 250), (*who, 200, 300, 150, 250)]


def test_capacity_status_at_0_to_3_seats(campus):
    found = [r[1:2] + r[3:] for r in rows(reports.capacity_status(campus))]
    assert found == [
        ("CS1", "Ann Lee", 3, 3, 0, "AT/OVER CAPACITY"), ("CS1", "Ann Lee", 2, 1, 1, "NEAR CAPACITY"),
        ("CS2", "Bo Ray", 2, 0, 2, "NEAR CAPACITY"), ("CS2", "Bo Ray", 4, 1, 3, "OK"),
    ]


def test_section_balance_and_load_limits(campus):
    assert sorted(rows(reports.course_section_balance(campus))) == [(10, "CS1", 2, 4, 1, 3, 2), (11, "CS2", 2, 1, 0, 1, 1)]
    assert rows(reports.instructor_load_limits(campus, limit=5)) == [(3, "Bo Ray", 2, 8, 3)]


def test_predictions_without_earlier_rows_and_with_one_word_terms(campus):
    fresh = campus.replace(enrollments=campus.enrollments.where("offering_id <> 90"))
    assert sorted(rows(forecasting.pass_probability(fresh))) == [(k, 0.5) for k in (1, 3, 5, 9, 10)]
    assert rows(campus.terms.where("term_id = 1").select(forecasting.season("name"))) == [(None,)]


def test_steps_behind_the_reports(campus):
    ordered = lambda df: sorted(rows(df), key=repr)
    assert ordered(steps.passed_courses(campus)) == [(3, 10), (3, 11)]
    assert ordered(steps.graded_completions(campus)) == [
        (2, 2, 101, 10, "CS1", "Intro", Decimal("59.99")), (6, 3, 103, 11, "CS2", "Next", Decimal("90.00"))
    ]
    current = steps.current_enrollments(campus)
    assert ordered(current) == [
        (1, 1, "enrolled", 101, 10, TERM), (10, 2, "enrolled", 101, 10, TERM), (2, 2, "completed", 101, 10, TERM),
        (3, 1, "enrolled", 102, 10, TERM), (5, 1, "enrolled", 103, 11, TERM), (6, 3, "completed", 103, 11, TERM), (9, 3, "enrolled", 101, 10, TERM),
    ]
    assert ordered(steps.required_prerequisites(current, campus.course_prerequisites)) == [
        (e, s, TERM, 11, 10) for e, s in ((5, 1), (5, 1), (6, 3), (6, 3))
    ]
    assert ordered(steps.student_timetable(campus)) == [
        (1, 101, 1, 1, 100, 200), (1, 102, 2, 1, 200, 300), (1, 103, 3, 1, 150, 250), (2, 101, 1, 1, 100, 200), (3, 101, 1, 1, 100, 200)
    ]


def test_history_of_all_terms(campus):
    assert sorted(rows(history.course_demand_by_term(campus))) == [
        (1, "Summer", 10, "CS1", 1, 0, 1, 0), (3, TERM, 10, "CS1", 6, 4, 1, 0), (3, TERM, 11, "CS2", 3, 1, 1, 1)
    ]
    # The two Ann Lees count as one name.
    assert sorted(rows(history.instructor_workload_by_term(campus))) == [(1, "Ann Lee", 1, 3, 0), (3, "Ann Lee", 2, 6, 2), (3, "Bo Ray", 2, 8, 1)]
