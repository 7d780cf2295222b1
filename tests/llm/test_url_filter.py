from datetime import datetime

from feedviews.llm.url_filter import judge_captures

EVENTS = "list_name string, entry string, action string, changed_at timestamp"


def day(n):
    return datetime(2026, 1, n)


def test_captures_meet_the_entries_active_at_their_time(spark):
    events = [
        ("ads", "bad.example", "added", day(5)), ("ads", "bad.example", "removed", day(10)), ("ads", "bad.example", "added", day(20)),
        ("spam", "https://Ok.example:80/spam/", "added", day(1)), ("spam", "ok.example/spam", "added", day(3)),
        ("spam", None, "added", day(1)), ("spam", "late.example", "added", None), ("spam", "odd.example", "paused", day(1)),
        ("ads", "gone.example", "added", day(4)), ("ads", "gone.example", "removed", day(4)),
    ]
    captures = [
        (1, "http://www.BAD.example/x?y=1", day(4), []), (1, "http://www.BAD.example/x?y=1", day(5), ["ads:bad.example"]),
        (2, "https://bad.example", day(10), []), (2, "https://bad.example", day(10), []), (3, "https://a.b.bad.example.:8080/#f", day(25), ["ads:bad.example"]),
        (4, "https://user@ok.example/spam/page", day(2), ["spam:ok.example/spam"]), (4, "https://ok.example/spam/page", day(4), ["spam:ok.example/spam"]),
        (5, "https://ok.example/spammer", day(4), []), (6, "notbad.example", day(6), []), (7, None, day(6), []), (8, "https://bad.example", None, []),
        (9, "", day(6), []), (10, "https://gone.example/", day(6), []), (11, "https://late.example/", day(6), []), (12, "https://odd.example/", day(6), []),
        (13, "https://ok.example/spam" + "/x" * 3000, day(6), ["spam:ok.example/spam"]),
    ]
    schema = "entry long, url string, fetched_at timestamp, expected array<string>"
    got = judge_captures(spark.createDataFrame(captures, schema), spark.createDataFrame(events, EVENTS)).collect()
    assert len(got) == len(captures)
    for r in got:
        assert r.blocked_by == r.expected and r.blocked == bool(r.expected), r


def test_empty_tables(spark):
    none = spark.createDataFrame([], EVENTS)
    captures = spark.createDataFrame([(1, "https://bad.example", day(1))], "page_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in judge_captures(captures, none).collect()] == [False]
    assert judge_captures(captures.limit(0), none).count() == 0
