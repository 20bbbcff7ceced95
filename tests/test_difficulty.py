"""Adjusted grades against a direct solution of the same least-squares problem."""

import numpy as np
import pytest

from registrar.plans.difficulty import changes, course_difficulty
from registrar.sources.parquet import read_tables


def _solved(t) -> dict[int, tuple[int, float]]:
    courses = {r.course_id for r in t.courses.collect()}
    course_of = {r.offering_id: r.course_id for r in t.course_offerings.collect() if r.course_id in courses}
    rows = {
        r.enrollment_id: (r.student_id, course_of[r.offering_id], float(r.final_grade))
        for r in t.enrollments.where("status = 'completed'").collect()
        if r.final_grade is not None and r.student_id is not None and r.offering_id in course_of
    }
    if not rows:
        return {}
    students, courses, grades = zip(*rows.values())
    (_, s), (ids, c) = (np.unique(v, return_inverse=True) for v in (students, courses))
    grades = np.array(grades)
    met = np.zeros((s.max() + 1, len(ids)))
    np.add.at(met, (s, c), 1)
    rest = grades - grades.mean()
    weights = met.sum(1) + 1
    matrix = np.diag(met.sum(0) + 1) - met.T @ (met / weights[:, None])
    ease = np.linalg.solve(matrix, np.bincount(c, rest) - met.T @ (np.bincount(s, rest) / weights))
    return {int(k): (int(n), grades.mean() + e) for k, n, e in zip(ids, met.sum(0), ease)}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_adjusted_grades_solve_the_least_squares_problem(spark, folder, request):
    tables = read_tables(spark, request.getfixturevalue(folder))
    found = {r.course_id: (r.completions, r.adjusted_grade) for r in course_difficulty(tables).collect()}
    wanted = _solved(tables)
    assert found.keys() == wanted.keys() and len(found) > 10
    for course, (completions, grade) in wanted.items():
        assert found[course][0] == completions and found[course][1] == pytest.approx(grade, abs=1e-6)


def test_without_completions_there_are_no_courses(spark, sf0001):
    tables = read_tables(spark, sf0001)
    assert course_difficulty(tables.replace(enrollments=tables.enrollments.limit(0))).count() == 0


def test_a_step_sends_no_table_to_every_task(spark):
    pairs = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (2, 10, 2)], "student_id long, course_id long, n long")
    state = spark.createDataFrame([(10, 3, 1.5), (11, 1, 3.0)], "course_id long, completions long, step double")
    moved = changes(pairs, state)
    assert "Broadcast" not in moved._jdf.queryExecution().executedPlan().toString()
    assert {r.course_id: r.change for r in moved.collect()} == {10: pytest.approx(2.5), 11: pytest.approx(4.5)}
