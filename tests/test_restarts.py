"""Request jobs that are stopped, given more requests, and started again."""

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from registrar import jobs
from registrar.sources.parquet import from_rows, table_path


@pytest.fixture
def growing(sf0001, tmp_path):
    """A copy of the tables whose requests come in two files, and a function that adds the second."""

    def split(first_part):
        folder = tmp_path / "tables"
        folder.mkdir()
        for name in ("terms", "course_offerings", "enrollments", "students"):
            shutil.copy(table_path(sf0001, name), folder)
        rows = pq.read_table(table_path(sf0001, "registration_requests"))
        chosen = pa.array(first_part(rows.to_pandas()))
        requests = folder / "registration_requests.parquet"
        requests.mkdir()
        pq.write_table(rows.filter(chosen), requests / "a.parquet")
        return str(folder), lambda: pq.write_table(rows.filter(pa.compute.invert(chosen)), requests / "b.parquet")

    return split


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _latest_deliveries(rows):
    """Everything but the earlier deliveries of repeated requests, and every tenth request."""
    last = rows.groupby("request_id")["received_at"].transform("max")
    return (rows["received_at"] == last) & (rows["request_id"] % 10 != 0)


@pytest.mark.parametrize(
    "job", ["stream_dedup_requests", "registration_stream_apply", "live_seat_counts", "capacity_alerts_stream"]
)
def test_streams_take_earlier_deliveries_after_a_restart(spark, sf0001, growing, tmp_path, job):
    folder, add_rest = growing(_latest_deliveries)
    run, state = getattr(jobs, job), str(tmp_path / "state")
    before = _rows(run(spark, folder, state))
    assert _rows(run(spark, folder, state)) == before
    add_rest()
    after = _rows(run(spark, folder, state))
    if job == "stream_dedup_requests":
        from registrar.plans.requests import first_deliveries

        want = first_deliveries(spark.read.parquet(table_path(sf0001, "registration_requests")))
    else:
        want = jobs.registration_batch_apply(spark, sf0001)
        if job != "registration_stream_apply":
            offerings = spark.read.parquet(table_path(sf0001, "course_offerings"))
            latest = offerings.join(jobs.latest_term(spark, sf0001).select("term_id"), "term_id")
            want.createOrReplaceTempView("applied")
            latest.createOrReplaceTempView("latest")
            full = "HAVING count(a.offering_id) >= capacity" if job == "capacity_alerts_stream" else ""
            want = spark.sql(
                "SELECT l.offering_id, capacity, count(a.offering_id) FROM latest l LEFT JOIN applied a "
                f"ON a.offering_id = l.offering_id AND a.status = 'enrolled' GROUP BY ALL {full}"
            )
    assert after == _rows(want)


def test_window_counts_go_on_after_a_restart(spark, sf0001, growing, tmp_path):
    folder, add_rest = growing(lambda rows: rows["request_id"] % 3 == 0)
    state = str(tmp_path / "state")
    before = _rows(jobs.request_volume_windows(spark, folder, state))
    assert _rows(jobs.request_volume_windows(spark, folder, state)) == before
    add_rest()
    assert _rows(jobs.request_volume_windows(spark, folder, state)) == _rows(jobs.request_volume_windows(spark, sf0001))


def test_batch_apply_takes_batches_that_came_since(spark, sf0001, growing, tmp_path):
    def early(rows):
        first = rows.sort_values("received_at").drop_duplicates("request_id").set_index("request_id")["batch_id"]
        return rows["request_id"].map(first) <= first.median()

    folder, add_rest = growing(early)
    state = str(tmp_path / "state")
    jobs.registration_batch_apply(spark, folder, state)
    add_rest()
    after = jobs.registration_batch_apply(spark, folder, state)
    assert _rows(after) == _rows(jobs.registration_batch_apply(spark, sf0001))
    assert spark.read.json(f"{state}/progress").count() == 2


def test_windows_count_a_request_in_the_hour_of_its_first_delivery(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 8, 1, hour)
    # Made-up deliveries: request 1 comes twice, with its first delivery last in the file.
    rows = [
        (1, 1, "insert", at(9), at(12), 1, 1, "enrolled", None, "phone"),
        (1, 1, "insert", at(8), at(10), 1, 1, "enrolled", None, "web"), (2, 1, "insert", at(8), at(9), 1, 2, "enrolled", None, "web"),
    ]
    folder = str(tmp_path / "tables")
    from_rows(spark, "registration_requests", rows).coalesce(1).write.parquet(table_path(folder, "registration_requests"))
    for _ in range(2):
        assert _rows(jobs.request_volume_windows(spark, folder, str(tmp_path / "state"))) == [(at(8), "web", 2)]
