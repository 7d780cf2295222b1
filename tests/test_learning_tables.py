"""The nested-feed jobs against plain-Python versions over the sf0.01 tables."""

import json

import pytest

from feedviews.plans import learning
from tests import brute


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def expected_records(tables):
    return brute.raw_records(brute.read_table(f"{tables}/envelope_lines.parquet"))


def _norm_value(v):
    if v is None:
        return None
    if v[:1] in ("{", "["):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def test_raw_view_matches(spark, tables, expected_records):
    got = learning.feed_to_raw_view(spark, tables).collect()
    key = lambda r: (r["file_name"], r["line_no"], r["record_index"])
    exp = {key(r): (r["source"], {k: _norm_value(v) for k, v in r["record"].items()}) for r in expected_records}
    act = {key(r): (r["source"], {k: _norm_value(v) for k, v in r["record"].items()}) for r in got}
    assert len(got) == len(expected_records)
    assert act == exp


def test_build_blocks_matches(spark, tables, expected_records):
    got = learning.build_blocks(spark, tables)
    exp = brute.block_rows(expected_records)
    cols = ["block", "file_name", "line_no", "record_index", *learning.BLOCK_FIELDS]
    exp_rows = [tuple(r.get(c) for c in cols) for r in exp]
    act_rows = [tuple(r[c] for c in cols) for r in got.collect()]
    assert brute.multiset(act_rows) == brute.multiset(exp_rows)


def test_feed_to_drafts_matches(spark, tables, expected_records):
    got = learning.feed_to_drafts(spark, tables)
    assert got.columns == learning.DRAFT_COLUMNS
    exp = brute.learning_draft(brute.block_rows(expected_records))
    assert brute.multiset(map(tuple, got.collect())) == brute.multiset(exp)
