"""Seats, advising and upserts on rows worked out by hand.  All names and emails are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from registrar.plans import advising, requests, seating
from registrar.sources.parquet import Tables, from_rows

FALL, SPRING, NEXT = dt.date(2025, 9, 1), dt.date(2026, 2, 1), dt.date(2026, 9, 1)


@pytest.fixture(scope="module")
def campus(spark):
    """Three terms; course 2 requires course 1, and offerings 5 and 6 are two sections of course 3."""
    rows = {
        "terms": [(1, "F", FALL, SPRING), (2, "S", SPRING, NEXT), (3, "N", NEXT, dt.date(2027, 1, 1)), (4, "Short", SPRING, NEXT)],
        "courses": [(c, f"C{c}", f"Course {c}", 3) for c in (1, 2, 3)],
        "course_prerequisites": [(2, 1), (2, 1), (3, 3)],
        "course_offerings": [(1, 1, 1, None, 9), (2, 2, 2, None, 9), (3, 1, 4, None, 9), (4, 2, 3, None, 9), (5, 3, 3, None, 9), (6, 3, 3, None, 1), (7, 3, 3, None, 9)],
        "schedule_sessions": [(1, 4, 1, 100, 200), (2, 5, 1, 150, 250), (3, 6, 2, 100, 200), (4, 7, 1, 199, 300)],
        "students": [(s, "A", "B", f"{s}@uni.example", None) for s in (1, 2, 3, 4)],
        "enrollments": [
            (1, 1, 1, "completed", Decimal(50)), (2, 1, 2, "completed", Decimal(70)),  # course 1 in the first term
            (3, 3, 1, "completed", Decimal(80)),  # a retake that starts with the attempt below
            (4, 2, 1, "completed", Decimal(60)), (5, 2, 2, "completed", Decimal(30)), (5, 2, 2, "completed", Decimal(30)),
            (6, 4, 1, "completed", Decimal(90)), (7, 4, 3, "enrolled", None), (8, 5, 3, "enrolled", None), (9, 1, 4, "dropped", None),
        ],
    }
    return Tables(spark, None, {name: from_rows(spark, name, r) for name, r in rows.items()})


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_prerequisite_counts_from_the_next_term_on(campus):
    # Prepared: student 2 in the second term, student 1 in the third. A pass in a term that starts with the attempt is too late.
    assert _rows(advising.prerequisite_effect(campus)) == [(2, 1, 2, Decimal(50), 1, Decimal(100))]


def test_only_courses_with_all_prerequisites_passed_are_open(campus):
    assert _rows(advising.course_eligibility(campus)) == [(2, 2, 1)]


def test_retention_shows_terms_without_returning_students(campus):
    assert _rows(advising.student_retention(campus)) == [
        (1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 2, 1), (1, 4, 2, 1), (3, 3, 1, 1)
    ]


def test_a_swap_must_fit_the_rest_of_the_week(campus):
    assert _rows(seating.section_swaps(campus)) == [(3, 5, 6)]
    full = campus.enrollments.unionByName(from_rows(campus.enrollments.sparkSession, "enrollments", [(10, 6, 4, "enrolled", None)]))
    assert _rows(seating.section_swaps(campus.replace(enrollments=full))) == []


def _request(request, batch, kind, minute, offering, student, received=0, status="enrolled", grade=None):
    at = dt.datetime(2026, 8, 1, 8, minute)
    return request, batch, kind, at, at + dt.timedelta(hours=received), offering, student, status, grade, "web"


def test_seats_of_a_popular_offering_go_by_submission(spark, campus):
    students = from_rows(spark, "students", [(s, "A", "B", None, None) for s in range(2000)])
    asked = [_request(r, 1, "insert", r * 7 % 60, 5, r) for r in range(1000)] + [_request(r, 1, "insert", 5, 7, r) for r in range(1000, 1004)]
    asked += [_request(1500, 1, "insert", 0, 5, 10), _request(10, 1, "insert", 9, 5, 10, received=2)]
    t = campus.replace(students=students, registration_requests=from_rows(spark, "registration_requests", asked))
    outcome = seating.allocate_seats(t)
    # Student 3 holds a seat already, and student 10 asked first with the later request id.
    order = sorted((r[3], r[0], r[6]) for r in asked[:1000] if r[6] not in (3, 10))
    order = sorted([*order, (dt.datetime(2026, 8, 1, 8, 0), 1500, 10)])
    wanted = [(r, 5, s, "seated" if n < 8 else "waitlisted", n + 1 if n < 8 else n - 7) for n, (_, r, s) in enumerate(order)]
    assert _rows(outcome) == sorted(wanted + [(r, 7, r, "seated", r - 999) for r in range(1000, 1004)])
    assert [tuple(r) for r in seating.waitlist_report(t, outcome).collect()] == [(3, "C3", "Course 3", 991, 1)]
    added = seating.seated_enrollments(t, outcome).collect()
    assert sorted(r.enrollment_id for r in added) == list(range(10, 22)) and {r.status for r in added} == {"enrolled"}


def test_an_upsert_takes_only_requests_first_delivered_in_its_batch(spark, campus):
    rows = [
        _request(1, 2, "upsert", 0, 4, 3, status="completed", grade="77"),
        _request(2, 1, "insert", 0, 4, 3), _request(2, 2, "upsert", 0, 4, 3, received=5, status="dropped"),
    ]
    t = campus.replace(registration_requests=from_rows(spark, "registration_requests", rows))
    assert _rows(requests.upsert_enrollments(t)) == [(7, 4, 3, "completed", Decimal(77), "updated")]
