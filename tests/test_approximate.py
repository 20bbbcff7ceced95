"""Approximate statistics against exact ones, within their allowed errors."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import duckdb
import pytest

from registrar import jobs


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(folder, columns, where):
    return duckdb.sql(
        f"SELECT {columns} FROM '{folder}/enrollments.parquet' e JOIN '{folder}/course_offerings.parquet' o "
        f"USING (offering_id) WHERE o.course_id IS NOT NULL AND {where}"
    ).fetchall()


def test_distinct_students_are_within_a_twentieth(spark, folder):
    students = defaultdict(set)
    for term, course, student in _rows(folder, "term_id, course_id, student_id", "term_id IS NOT NULL AND student_id IS NOT NULL"):
        students[term, course].add(student)
    found = {(r.term_id, r.course_id): r.students_estimate for r in jobs.approx_distinct_students(spark, folder).collect()}
    assert set(found) == set(students)
    assert all(abs(found[key] - len(own)) <= 0.05 * len(own) for key, own in students.items())


def test_grade_quantiles_are_within_a_hundredth_of_the_ranks(spark, folder):
    grades = defaultdict(list)
    for course, grade in _rows(folder, "course_id, final_grade", "status = 'completed' AND final_grade IS NOT NULL"):
        grades[course].append(float(grade))
    found = {r.course_id: r for r in jobs.approx_grade_quantiles(spark, folder).collect()}
    assert set(found) == set(grades)
    for course, own in grades.items():
        own.sort()
        row, n = found[course], len(own)
        assert row.graded == n
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            first, last = bisect_left(own, value) + 1, bisect_right(own, value)
            assert first <= last  # one of the course's grades
            # The grade of rank r stands for the ranks above r - 1 up to r.
            assert first - 1 - 0.01 * n <= share * n <= last + 0.01 * n


def test_top_courses_have_the_most_rows(spark, folder):
    counts = Counter(course for (course,) in _rows(folder, "course_id", "true"))
    found = jobs.approx_top_courses(spark, folder).collect()
    best = sorted(counts.values(), reverse=True)[:20]
    assert len(found) == len(best)
    total = sum(counts.values())
    for row in found:
        assert abs(row.rows_estimate - counts[row.course_id]) <= 0.001 * total
        assert counts[row.course_id] >= best[-1] - 0.002 * total
