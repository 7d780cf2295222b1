import hashlib
from collections import defaultdict

from feedviews.llm.exact_dedup import EXACT_COPIES_SQL, exact_copies, exact_copies_of_documents
from tests.llm.helpers import docs_frame
from tests.oracle import duck, duck_rows, spark_rows


def brute(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    out = []
    for i, t in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


def test_copies_of_frequent_rare_and_odd_texts(spark):
    rows = [(i, "same text") for i in range(40)] + [(100 + i, f"text {i % 7}") for i in range(20)]
    rows += [(200, None), (201, ""), (202, " "), (None, "text 1"), (None, "only without an id"), (203, "é" * 50_000)]
    for support in (0.3, 0.01):
        got = exact_copies(docs_frame(spark, rows), support).collect()
        assert sorted(map(tuple, got), key=str) == brute(rows)


def test_repeated_rows_and_clashing_columns(spark):
    docs = docs_frame(spark, [(1, "a"), (1, "a"), (2, "b")]).withColumnsRenamed({"lang": "digest", "source": "keep_id"})
    got = sorted(map(tuple, exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect()))
    assert got == [(1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]


def test_empty_table(spark):
    assert exact_copies(docs_frame(spark, [])).count() == 0


def test_matches_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = exact_copies_of_documents(spark, folder)
    assert spark_rows(got) == duck_rows(duck(folder), EXACT_COPIES_SQL, got.columns)
