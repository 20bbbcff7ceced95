"""Insert-if-absent and upsert on small hand-built batches (made-up rows)."""

import datetime as dt
from decimal import Decimal

import pytest

from registrar.plans import requests
from registrar.sources.parquet import Tables, from_rows

T0 = dt.datetime(2026, 8, 3, 9, 0, 0)


def _req(rid, batch, kind, off, stu, status, grade=None, minutes=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (rid, batch, kind, at, at, off, stu, status, grade, "portal")


def _tables(spark, enrollments, reqs):
    return Tables(
        spark,
        None,
        {
            "enrollments": from_rows(spark, "enrollments", enrollments),
            "registration_requests": from_rows(spark, "registration_requests", reqs),
        },
    )


def test_insert_ignore_skips_conflicts_and_keeps_null_pairs(spark):
    enrollments = [(10, 1, 100, "enrolled", None), (10, 1, 100, "enrolled", None)]
    reqs = [
        _req(1, 1, "insert", 1, 100, "enrolled"),   # already enrolled: skipped
        _req(2, 1, "insert", 2, 100, "enrolled"),   # new
        _req(3, 2, "insert", 2, 100, "enrolled"),   # same pair as request 2, later batch: skipped
        _req(4, 1, "insert", 3, None, "enrolled"),  # NULL student never conflicts
        _req(5, 1, "insert", 3, None, "enrolled"),
        _req(2, 1, "insert", 2, 100, "enrolled", minutes=90),  # resent copy of request 2
        _req(6, 1, "upsert", 4, 100, "enrolled"),   # not an insert
    ]
    got = sorted(tuple(r) for r in requests.insert_ignore_enrollments(_tables(spark, enrollments, reqs)).collect())
    assert got == [(2, 11, 2, 100, "enrolled"), (4, 12, 3, None, "enrolled"), (5, 13, 3, None, "enrolled")]


def test_upsert_updates_all_rows_of_a_pair_and_inserts_the_rest(spark):
    enrollments = [
        (10, 1, 100, "enrolled", Decimal("50.00")),
        (11, 1, 100, "enrolled", None),          # same pair under another id
        (12, 2, 200, "completed", Decimal("80.00")),
    ]
    reqs = [
        _req(7, 5, "upsert", 1, 100, "completed", " 87.5 "),
        _req(8, 5, "upsert", 2, 200, "dropped", "n/a"),   # not a number: NULL overwrites
        _req(9, 5, "upsert", 3, 300, "enrolled", None),
        _req(6, 5, "upsert", 4, 400, "enrolled", "70"),
    ]
    got = sorted(tuple(r) for r in requests.upsert_enrollments(_tables(spark, enrollments, reqs), 5).collect())
    assert got == [
        (10, 1, 100, "completed", Decimal("87.50"), "updated"),
        (11, 1, 100, "completed", Decimal("87.50"), "updated"),
        (12, 2, 200, "dropped", None, "updated"),
        (13, 4, 400, "enrolled", Decimal("70.00"), "inserted"),
        (14, 3, 300, "enrolled", None, "inserted"),
    ]


def test_upsert_batch_repeating_a_pair_fails(spark):
    reqs = [_req(1, 3, "upsert", 1, 100, "completed", "90"), _req(2, 3, "upsert", 1, 100, "dropped")]
    with pytest.raises(requests.RepeatedKeyError):
        requests.upsert_enrollments(_tables(spark, [], reqs), 3)
