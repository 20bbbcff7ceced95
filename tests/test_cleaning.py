"""The clean snapshot keeps exactly the rows that rules allow, and a second build changes nothing."""

import pytest
from pyspark.sql import functions as F

from registrar import schema
from registrar.plans import cleaning, quality
from registrar.sources.parquet import Tables, from_rows, read_tables


def _fails(table, row):
    for owner, column, low, high in schema.RANGE_CHECKS:
        if owner == table and row[column] is not None:
            if row[column] < low or (high is not None and row[column] > high):
                return True
    for owner, left, sign, right, _ in schema.PAIR_CHECKS:
        if owner == table and None not in (row[left], row[right]):
            if not (row[left] < row[right] if sign == "<" else row[left] != row[right]):
                return True
    return table == "enrollments" and row["status"] not in (*schema.STATUSES, None)


def _clean_by_hand(t):
    """Rows kept and counts by reason, one row at a time."""
    kept, counts = {}, {}
    for table in schema.CORE_TABLES:
        rows = [r.asDict() for r in t[table].collect()]
        key = schema.PRIMARY_KEYS[table]
        count = dict.fromkeys(("row_count", *cleaning.REASONS, "kept"), 0) | {"row_count": len(rows)}
        parents = {
            fk.column: {r[fk.parent_key] for r in kept[fk.parent]} for fk in schema.FOREIGN_KEYS if fk.child == table
        }
        left = []
        for row in rows:
            if any(row[c] is None for c in (*key, *schema.NOT_NULL[table])):
                count["missing"] += 1
            elif _fails(table, row):
                count["failed_check"] += 1
            elif any(row[c] is not None and row[c] not in ids for c, ids in parents.items()):
                count["orphaned"] += 1
            else:
                left.append(row)
        rules = [key, *(unique for owner, unique in schema.UNIQUE if owner == table)]
        seen, kept[table] = set(), []
        for row in sorted(left, key=lambda r: [r[c] for c in key]):
            values = {(rule, tuple(row[c] for c in rule)) for rule in rules if None not in [row[c] for c in rule]}
            if values & seen:
                count["repeated"] += 1
            else:
                seen |= values
                kept[table].append(row)
        count["kept"] = len(kept[table])
        counts[table] = count
    return kept, counts


@pytest.mark.parametrize("name", ["sf0001", "odd_dir"])
def test_snapshot_equals_a_row_by_row_build(spark, request, tmp_path, name):
    t = read_tables(spark, request.getfixturevalue(name))
    found = cleaning.build_clean_snapshot(t, f"{tmp_path}/clean", f"{tmp_path}/rejected").collect()
    kept, counts = _clean_by_hand(t)
    assert {r.table_name: {k: v for k, v in r.asDict().items() if k != "table_name"} for r in found} == counts
    clean = read_tables(spark, f"{tmp_path}/clean")
    for table in schema.CORE_TABLES:
        key = schema.PRIMARY_KEYS[table]
        ids = lambda rows: sorted(tuple(r[c] for c in key) for r in rows)
        assert ids(clean[table].collect()) == ids(kept[table])
    assert quality.integrity_audit(clean).isEmpty()
    again = cleaning.build_clean_snapshot(clean, f"{tmp_path}/again", f"{tmp_path}/none").collect()
    assert all(r.kept == r.row_count for r in again)


def test_rejection_travels_to_all_that_refer_to_a_row(spark, tmp_path):
    # Names and emails are made up for the test.
    rows = {
        "students": [(1, "Ada", "L", "a@uni.example", None), (2, "Bo", "C", "a@uni.example", None), (3, "Cy", None, "c@uni.example", None)],
        "instructors": [(1, "Kim", "k@uni.example")], "terms": [],
        "courses": [(1, "CS1", "One", 3), (2, "CS2", "Two", 12)],
        "course_offerings": [(1, 1, None, 1, 30), (2, 2, None, 1, 30)],
        "schedule_sessions": [(1, 1, 1, 10, 20), (2, 2, 1, 10, 20)],
        "enrollments": [(1, 1, 1, "enrolled", None), (1, 1, 1, "enrolled", None), (2, 1, 2, None, None), (3, 2, 1, None, None), (4, 1, None, None, None), (5, 1, None, None, None)],
        "course_prerequisites": [(1, 2)],
    }
    t = Tables(spark, None, {name: from_rows(spark, name, r) for name, r in rows.items()})
    found = {r.table_name: r for r in cleaning.build_clean_snapshot(t, f"{tmp_path}/clean", f"{tmp_path}/rejected").collect()}
    assert found["students"][1:] == (3, 1, 0, 0, 1, 1) and found["courses"].failed_check == 1
    assert found["course_offerings"].orphaned == found["schedule_sessions"].orphaned == found["course_prerequisites"].orphaned == 1
    assert found["enrollments"][1:] == (6, 0, 0, 2, 1, 3)
    aside = spark.read.parquet(f"{tmp_path}/rejected/enrollments.parquet")
    assert sorted((r.enrollment_id, r.reason) for r in aside.where(F.col("table_name") == "enrollments").collect()) == [
        (1, "repeated"), (2, "orphaned"), (3, "orphaned")
    ]
