import datetime as dt
from collections import Counter

from feedviews.plans.draft_changes import draft_changes, draft_row_changes
from feedviews.plans.learning import DRAFT_COLUMNS
from tests import brute


def expected(lines):
    """Build the draft anew after every day and compare it with the day before."""
    out, before = Counter(), Counter()
    for day in sorted({r["received_at"].date() for r in lines}):
        known = [r for r in lines if r["received_at"].date() <= day]
        after = Counter(tuple(r) for r in brute.current_draft(brute.current_state(brute.raw_records(known))))
        for row in (after - before).elements():
            out[day, "appeared", *row] += 1
        for row in (before - after).elements():
            out[day, "disappeared", *row] += 1
        before = after
    return out


def test_as_a_draft_for_every_day(spark, data_dir):
    for table in (f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"):
        got = Counter(tuple(r) for r in draft_changes(spark, table).collect())
        assert got == expected(brute.read_table(f"{table}/envelope_lines.parquet"))
        assert max(got.values()) == 1


def test_late_versions_moves_and_gaps(spark):
    schema = "block string, object_id string, name string, parent_fk string, priceAmount string, has_updated_at boolean, updated_at_rank timestamp, received_at timestamp, file_name string, line_no long, record_index int"

    def version(day, block, id_, name, parent, amount, updated):
        return (block, id_, name, parent, amount, True, dt.datetime(2026, 1, updated), dt.datetime(2026, 1, day, 5), "f", 1, 0)

    rows = [
        version(1, "training", "t1", "A", None, None, 1),
        version(2, "session", "s1", "S", "t1", None, 5),
        version(3, "session", "s1", "late", "t1", None, 4),  # older than what is known
        version(4, "price", "p1", None, "s1", "3", 1),
        version(5, "session", "s1", "S", None, None, 6),  # leaves the training
        version(6, "session", "s1", "S", "t1", None, 7),
        version(7, "price", "p1", None, "s1", "3", 8),  # the same values again
    ]
    got = {(r.day.day, r.change, *(r[c] for c in DRAFT_COLUMNS)) for r in draft_row_changes(spark.createDataFrame(rows, schema)).collect()}
    alone, plain, priced = ("A", "t1", None, None, None, None), ("A", "t1", "s1", "S", None, None), ("A", "t1", "s1", "S", "p1", "3")
    assert got == {
        (1, "appeared", *alone), (2, "disappeared", *alone), (2, "appeared", *plain), (4, "disappeared", *plain), (4, "appeared", *priced),
        (5, "disappeared", *priced), (5, "appeared", *alone), (6, "disappeared", *alone), (6, "appeared", *priced),
    }
