"""Exam plans keep both laws: conflicting courses apart, and no course could move to a lower slot."""

import random

import pytest

from registrar.plans import exams
from registrar.sources.parquet import read_tables


def _assert_laws(courses, pairs, plan):
    slots = {r.course_id: r.slot for r in plan}
    assert len(plan) == len(slots) and set(slots) == courses
    near = {c: set() for c in courses}
    for a, b in pairs:
        near[a].add(slots[b])
    assert all(slots[c] not in near[c] and set(range(1, slots[c])) <= near[c] for c in courses)


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_plan_of_the_latest_term(spark, request, name):
    t = read_tables(spark, request.getfixturevalue(name))
    term = max((r.start_date, r.term_id) for r in t.terms.collect())[1]
    known = {r.course_id for r in t.courses.collect()}
    course = {r.offering_id: r.course_id for r in t.course_offerings.collect() if r.term_id == term and r.course_id in known}
    taken = {}
    for r in t.enrollments.where("status = 'enrolled' and student_id is not null").collect():
        if r.offering_id in course:
            taken.setdefault(r.student_id, set()).add(course[r.offering_id])
    pairs = {(a, b) for together in taken.values() for a in together for b in together if a != b}
    _assert_laws(set(course.values()), pairs, exams.exam_slot_plan(t).collect())


@pytest.mark.parametrize("courses, chance", [(40, 0.15), (12, 1.0), (5, 0.0)])
def test_plan_of_a_random_graph(spark, courses, chance):
    draw = random.Random(courses)
    pairs = {(a, b) for a in range(courses) for b in range(a) if draw.random() < chance}
    pairs |= {(b, a) for a, b in pairs}
    graph = spark.createDataFrame(sorted(pairs), "course_id long, other_id long")
    plan = exams.lowest_free_slots(spark.range(courses).withColumnRenamed("id", "course_id"), graph)
    _assert_laws(set(range(courses)), pairs, plan.collect())


def _random_graph(spark, courses, chance):
    draw = random.Random(courses)
    pairs = {(a, b) for a in range(courses) for b in range(a) if draw.random() < chance}
    pairs |= {(b, a) for a, b in pairs}
    return pairs, spark.createDataFrame(sorted(pairs), "course_id long, other_id long")


@pytest.mark.parametrize("hubs", [0, 7])
def test_hubs_and_rounds_give_one_plan(spark, hubs):
    pairs, graph = _random_graph(spark, 40, 0.2)
    courses = spark.range(41).withColumnRenamed("id", "course_id")
    plan = exams.lowest_free_slots(courses, graph, hubs).collect()
    _assert_laws(set(range(41)), pairs, plan)
    assert sorted(plan) == sorted(exams.lowest_free_slots(courses, graph).collect())


def test_courses_that_all_conflict_need_no_round_each(spark, monkeypatch):
    stored = []
    keep = exams.materialize
    monkeypatch.setattr(exams, "materialize", lambda df, job: stored.append(job) or keep(df, job))
    _, graph = _random_graph(spark, 15, 1.0)
    plan = exams.lowest_free_slots(spark.range(15).withColumnRenamed("id", "course_id"), graph)
    assert sorted(r.slot for r in plan.collect()) == list(range(1, 16))
    assert len(stored) < 8
