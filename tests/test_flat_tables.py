"""Flat-feed jobs against plain-Python versions."""

import os
from collections import Counter

import pytest

from feedviews.plans import flat_feed
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def flat_lines(tables):
    return brute.read_table(f"{tables}/record_lines.parquet")


@pytest.fixture(scope="module")
def flat_rows(flat_lines):
    return brute.flat_canonical(brute.flat_records(flat_lines))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_read_flat_records(spark, tables, flat_lines):
    got = {(r["file_name"], r["line_no"]): (r["end_point"], r["record"])
           for r in flat_feed.read_flat_records(spark, tables).collect()}
    exp = {(r["file_name"], r["line_no"]): (r["record"].get("endPoint"), r["record"])
           for r in brute.flat_records(flat_lines)}
    norm = lambda d: {k: (v[0], {a: b for a, b in v[1].items() if not (b or "").startswith(("{", "["))})
                      for k, v in d.items()}
    assert norm(got) == norm(exp)


def test_quarantine(spark, tables, flat_lines):
    assert _rows(flat_feed.quarantine_bad_record_lines(spark, tables)) == Counter(brute.flat_quarantine(flat_lines))


def test_flat_draft(spark, tables, flat_rows):
    exp = brute.learning_draft(brute.canonical_blocks(flat_rows))
    assert _rows(flat_feed.flat_feed_to_drafts(spark, tables)) == Counter(exp)


def test_merge_and_combined_draft(spark, tables, flat_rows):
    nested = brute.nested_canonical(brute.block_rows(brute.raw_records(
        brute.read_table(f"{tables}/envelope_lines.parquet"))))
    flat = [{"feed": "flat", "record_index": 0, **r} for r in flat_rows]
    cols = flat_feed.MERGED_COLUMNS
    merged = [tuple(r[c] for c in cols) for r in nested + flat]
    assert _rows(flat_feed.merge_feeds(spark, tables)) == Counter(merged)
    both = [dict(zip(cols, m)) for m in merged]
    exp = brute.learning_draft(brute.canonical_blocks(both))
    assert _rows(flat_feed.combined_learning_draft(spark, tables)) == Counter(exp)


def test_flat_current_state(spark, tables, flat_rows):
    assert _rows(flat_feed.flat_current_state(spark, tables)) == Counter(brute.flat_current(flat_rows))


def test_flat_late_versions(spark, tables, flat_rows):
    rows = []
    for r in flat_rows:
        up = brute.instant(r["updatedAt"])
        if r["object_id"] is not None and up is not None:
            rows.append((r["block"], r["object_id"], r["file_name"], r["line_no"], up, r["received_at"]))
    groups = {}
    for row in rows:
        groups.setdefault(row[:2], []).append(row)
    exp = Counter()
    for group in groups.values():
        for row in group:
            earlier = [o[4] for o in group if o[5] < row[5]]
            if earlier and max(earlier) > row[4]:
                exp[(*row, max(earlier))] += 1
    assert _rows(flat_feed.flat_late_versions_report(spark, tables)) == exp


def test_default_parse_equals_all_exact_parse(spark, tables):
    import json

    from pyspark.sql import functions as F

    from feedviews.sources.flat import parse_flat_lines

    def norm(v):
        if v is not None and v[:1] in "[{":
            try:
                return json.dumps(json.loads(v), sort_keys=True)
            except ValueError:
                return v
        return v

    lines = spark.read.parquet(f"{tables}/record_lines.parquet")

    def records(parsed):
        return {
            (r["file_name"], r["line_no"]): (r["is_object"], None if r["record"] is None else
                                             {k: norm(v) for k, v in r["record"].items()})
            for r in parsed.collect()
        }

    assert records(parse_flat_lines(lines)) == records(parse_flat_lines(lines, exact=F.lit(True)))
