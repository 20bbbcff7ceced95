"""The snapshot load writes only when every declared rule holds."""

import datetime as dt
import os
from decimal import Decimal

from registrar.plans import quality
from registrar.sources.parquet import Tables, from_rows, read_tables


def _clean_tables(spark):
    # Names and emails are made up for the test.
    d1, d2 = dt.date(2026, 9, 7), dt.date(2026, 12, 18)
    rows = {
        "students": [(1, "Ada", "Lovel", "ada@uni.example", None), (2, "Bo", "Chen", "bo@uni.example", None)],
        "instructors": [(1, "Dr. Kim", "kim@uni.example")],
        "courses": [(1, "CS100", "Intro", 3), (2, "CS200", "Next", 4)],
        "terms": [(1, "2026 Fall", d1, d2)],
        "course_offerings": [(1, 1, 1, 1, 30), (2, 2, 1, None, 20)],
        "schedule_sessions": [(1, 1, 1, 32400, 36000), (2, 2, None, 36000, 39600)],
        "enrollments": [(1, 1, 1, "completed", Decimal("71.50")), (2, 2, 1, None, None), (3, 1, 2, "enrolled", None)],
        "course_prerequisites": [(2, 1)],
    }
    return Tables(spark, None, {name: from_rows(spark, name, r) for name, r in rows.items()})


def test_clean_tables_are_written(spark, tmp_path):
    t = _clean_tables(spark)
    target = str(tmp_path / "snapshot")
    health = quality.snapshot_load(t, target, str(tmp_path / "audit")).collect()
    assert len(health) == 8
    assert all(r.bad_rows == 0 and r.snapshot_written for r in health)
    written = read_tables(spark, target)
    assert written.enrollments.count() == 3
    assert sorted(os.listdir(target)) == sorted(f"{n}.parquet" for n in (r.table_name for r in health))


def test_a_broken_rule_blocks_the_write(spark, tmp_path):
    t = _clean_tables(spark)
    dirty = t.replace(
        courses=from_rows(spark, "courses", [(1, "CS100", "Intro", 3), (2, "CS200", "Next", 11)])
    )
    target = str(tmp_path / "snapshot")
    health = {r.table_name: r for r in quality.snapshot_load(dirty, target, str(tmp_path / "audit")).collect()}
    assert health["courses"].bad_rows == 1
    assert not any(r.snapshot_written for r in health.values())
    assert not os.path.exists(target)


def test_dirty_tables_are_not_written(spark, sf001, tmp_path):
    t = read_tables(spark, sf001)
    target = str(tmp_path / "snapshot")
    health = quality.snapshot_load(t, target, str(tmp_path / "audit")).collect()
    assert {r.snapshot_written for r in health} == {False}
    assert not os.path.exists(target)
    assert all(r.bad_rows <= r.row_count for r in health)
