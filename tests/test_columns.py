"""Readable amounts and instants end where their text ends."""

from pyspark.sql import functions as F

from feedviews.functions.columns import is_readable_amount, iso_instant


def test_a_final_line_break_is_not_part_of_a_value(spark):
    rows = [("12", "2026-01-02T03:04:05Z"), (" 12.50 ", "2026-01-02T03:04:05.25+01:00"), ("12\n", "2026-01-02T03:04:05Z\n"), ("12\r", None)]
    df = spark.createDataFrame(rows, "amount string, at string")
    got = df.select(is_readable_amount(F.col("amount")), iso_instant(F.col("at")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (True, True), (False, False), (False, False)]


def test_instants_may_leave_out_seconds(spark):
    rows = [("2026-01-02T03:04Z", "2026-01-02T03:04:00Z"), ("2026-01-02T03:04+01:00", "2026-01-02T02:04:00Z"), ("2026-01-02T03:04-02:00", "2026-01-02T05:04:00Z")]
    df = spark.createDataFrame(rows, "short string, full string")
    assert df.filter(iso_instant(F.col("short")) == iso_instant(F.col("full"))).count() == 3
