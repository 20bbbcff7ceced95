"""Column helpers and operators on small hand-built rows, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from registrar.functions.numeric import grade_text_fits, mean_2dp, parse_grade_text, percent_2dp
from registrar.operators.intervals import overlapping_pairs
from registrar.operators.numbering import number_rows


def test_percent_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 7)], "hits long, n long")
    got = [r[0] for r in df.select(percent_2dp(F.col("hits"), F.col("n"))).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00")]


def test_mean_of_many_grades_is_not_rounded_twice(spark):
    # 10,000 grades of 1.01 and 10,001 of 1.00 average 1.00499975.
    total = 10_000 * 101 + 10_001 * 100
    df = spark.createDataFrame([(total, 20_001), (-250, 100), (-249, 100)], "s long, n long")
    got = [r[0] for r in df.select(mean_2dp(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("1.00"), Decimal("-0.03"), Decimal("-0.02")]


def test_grade_text_parsing(spark):
    texts = [" 87.5 ", "87,5", "A-", "1000", "-3", "999.995", "999.994", "", "   ", None, "n/a", "+12", "1.005"]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    rows = df.select(parse_grade_text(F.col("g")).alias("v"), grade_text_fits(F.col("g")).alias("ok")).collect()
    values = [r.v for r in rows]
    fits = [r.ok for r in rows]
    assert values == [
        Decimal("87.50"), None, None, None, Decimal("-3.00"), None, Decimal("999.99"),
        None, None, None, None, Decimal("12.00"), Decimal("1.01"),
    ]
    assert fits == [True, False, False, False, True, False, True, False, False, True, False, True, True]


def test_numbering_is_dense_and_independent_of_partitioning(spark):
    rows = [(i % 7, 100 - i) for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b int")
    want = {(a, b): i + 1000 for i, (a, b) in enumerate(sorted(rows), start=1)}
    for parts in (1, 3, 13):
        got = number_rows(df.repartition(parts), ["a", "b"], "id", 1000, num_partitions=5)
        assert {(r.a, r.b): r.id for r in got.collect()} == want


def test_overlap_pairs_touching_nested_same_offering_and_null_day(spark):
    rows = [
        (1, 1, 10, 100, 200),   # offering 10
        (1, 1, 11, 200, 300),   # touches 10: no clash
        (1, 1, 12, 120, 150),   # nested in 10: clash
        (1, 1, 10, 130, 140),   # same offering as 10: never paired with it
        (1, None, 13, 100, 200),  # NULL weekday: never paired
        (2, 1, 14, 100, 200),   # another student
    ]
    df = spark.createDataFrame(rows, "student_id long, day_of_week int, offering_id long, start_time int, end_time int")
    got = sorted(
        (r.offering_id_1, r.offering_id_2, r.start_1, r.start_2)
        for r in overlapping_pairs(df, ["student_id", "day_of_week"], "offering_id", "start_time", "end_time").collect()
    )
    assert got == [(10, 12, 100, 120), (10, 12, 130, 120)]
