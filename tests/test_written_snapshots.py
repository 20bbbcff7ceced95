"""Jobs that write new table folders: what they return and what they leave there."""

from pathlib import Path

import pytest

from registrar import jobs, session
from registrar.schema import CORE_TABLES
from registrar.sources.parquet import from_rows, read_table, read_tables, table_path


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """The folder in which a job writes its outputs."""
    folder = str(tmp_path / "out")
    monkeypatch.setattr(jobs, "work_dir", lambda _spark, _job: folder)
    return folder


def test_reset_empties_all_dependants(spark, sf0001, written):
    rows = {r.table_name: (r.emptied, r.rows_after) for r in jobs.reset_tables(spark, sf0001).collect()}
    emptied = {"courses", "course_offerings", "course_prerequisites", "schedule_sessions", "enrollments"}
    assert set(rows) == set(CORE_TABLES)
    for name, (was_emptied, left) in rows.items():
        assert was_emptied == (name in emptied)
        assert left == (0 if was_emptied else read_table(spark, sf0001, name).count())
    for name in emptied:
        assert read_table(spark, written, name).count() == 0


def test_term_run_writes_every_report_in_its_order(spark, sf0001, written):
    counts = {r.report: r.row_count for r in jobs.term_report_run(spark, sf0001).collect()}
    names = ("course_enrollment", "instructor_workload", "grade_distribution", "prerequisite_violations", "schedule_conflicts", "capacity_status")
    assert set(counts) == set(names)
    for name in names:
        stored = [tuple(r) for r in spark.read.parquet(f"{written}/{name}").collect()]
        assert len(stored) == counts[name]
        assert sorted(map(str, stored)) == sorted(str(tuple(r)) for r in getattr(jobs, name)(spark, sf0001).collect())


def test_next_term_is_appended_to_the_tables(spark, sf0001, written):
    summary = jobs.next_term_opening(spark, sf0001).collect()
    before, after = read_tables(spark, sf0001), read_tables(spark, written)
    old = {r.offering_id for r in before.course_offerings.collect()}
    new = {r.offering_id: r for r in after.course_offerings.collect() if r.offering_id not in old}
    assert summary and len(new) == len(summary)
    # In the order of their plans, offerings are numbered on from the greatest id.
    assert [r.offering_id for r in sorted(summary)] == list(range(max(old) + 1, max(old) + 1 + len(summary)))
    terms = {r.term_id for r in after.terms.collect()}
    assert all(new[r.offering_id].course_id == r.course_id and r.term_id in terms for r in summary)
    assert all(r.instructor_id is not None for r in summary)
    sessions = after.schedule_sessions.count() - before.schedule_sessions.count()
    assert sessions == sum(r.session_count for r in summary)
    rejected = spark.read.parquet(f"{written}/rejected_plans")
    assert rejected.count() + len(summary) == before.offering_plans.count()
    assert rejected.where("reason IS NULL").count() == 0


def test_courses_without_offerings_are_retired_with_their_edges(spark, sf0001, tmp_path, written):
    source = str(tmp_path / "tables")
    courses = read_table(spark, sf0001, "courses")
    courses.write.parquet(table_path(source, "courses"))
    ids = sorted(r.course_id for r in courses.select("course_id").distinct().limit(4).collect())
    edges = from_rows(spark, "course_prerequisites", [(ids[0], ids[1]), (ids[2], ids[0]), (ids[2], ids[3]), (ids[1], ids[3])])
    edges.write.parquet(table_path(source, "course_prerequisites"))
    read_table(spark, sf0001, "course_offerings").limit(0).write.parquet(table_path(source, "course_offerings"))
    gone = spark.createDataFrame([(ids[0],), (ids[1],)], "course_id long")
    result = sorted(tuple(r) for r in jobs.retire_courses(spark, source, gone).collect())
    assert result == [(ids[0], 0, 2, "deleted"), (ids[1], 0, 2, "deleted")]
    assert [tuple(r) for r in read_table(spark, written, "course_prerequisites").collect()] == [(ids[2], ids[3])]
    left = read_table(spark, written, "courses")
    assert left.count() == courses.where(~courses.course_id.isin(ids[:2])).count()


def test_outputs_go_to_a_new_folder_each_time(spark):
    first, second = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert first != second and not Path(first).exists()
