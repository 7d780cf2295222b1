import random

from feedviews.llm.line_dedup import delete_repeated_lines, deduplicated_lines
from tests.llm.helpers import docs_frame


def brute(rows, min_words):
    """Delete every line of a run that occurs earlier, looking at all runs of all lengths."""
    sequences = []
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        lines = [(n, line) for n, line in enumerate((text or "").split("\n")) if line.split()]
        sequences.append((i, lines))
    seen, deleted = {}, {i: set() for i, _ in rows}
    for i, lines in sequences:
        for at in range(len(lines)):
            for size in range(1, len(lines) - at + 1):
                run = lines[at : at + size]
                content = tuple(line for _, line in run)
                if sum(len(line.split()) for line in content) >= min_words:
                    text, end = seen.setdefault(content, (i, at + size))
                    kept = max(end - at, 0) if text == i else 0  # lines of the first copy stay
                    deleted[i] |= {n for n, _ in run[kept:]}
    return deleted


def check(spark, rows, min_words):
    got = delete_repeated_lines(docs_frame(spark, rows), min_words).collect()
    expected = brute(rows, min_words)
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert set(r.deleted_lines) == expected[r.doc_id], (r.doc_id, texts[r.doc_id])
        kept = [line for n, line in enumerate((texts[r.doc_id] or "").split("\n")) if n not in expected[r.doc_id]]
        assert r.text == (None if texts[r.doc_id] is None else "\n".join(kept))


def test_repeated_runs_as_a_plain_version(spark):
    rng = random.Random(6)
    lines = ["a", "b c", "d e f", "", "g", "é h", " "]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(60)] + [(900, None), (901, "")]
    check(spark, rows, 5)
    check(spark, rows, 11)


def test_copies_passages_and_repeats_within_a_text(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"start\n{passage}\nend"), (2, f"other\n{passage}"), (3, f"{passage}\n{passage}\n{passage}"), (4, f"start\n{passage}\nend"), (5, "start\nend")]
    check(spark, rows, 50)


def test_the_first_copy_of_a_run_within_itself_stays(spark):
    rows = [(1, "\n".join(["x"] * 60)), (2, "\n".join("abc" * 40)), (3, "\n".join(["y"] * 49))]
    check(spark, rows, 50)
    left = {r.doc_id: r.text.split("\n") for r in delete_repeated_lines(docs_frame(spark, rows)).collect()}
    assert [len(left[i]) for i in (1, 2, 3)] == [50, 50, 49]


def test_very_many_lines(spark):
    text = "\n".join(f"line {i} of a long text" for i in range(80_000))
    left = {r.doc_id: r.text for r in delete_repeated_lines(docs_frame(spark, [(1, text), (2, f"{text}\nend")])).collect()}
    assert left == {1: text, 2: "end"}


def test_repeated_rows_and_no_rows(spark):
    long = " ".join(["x"] * 60)
    docs = docs_frame(spark, [(1, long), (1, long), (None, long), (None, "y")]).withColumnRenamed("lang", "at")
    got = sorted((str(r.doc_id), r.text) for r in delete_repeated_lines(docs).collect())
    assert got == [("1", ""), ("1", ""), ("None", long), ("None", "y")]
    assert delete_repeated_lines(docs_frame(spark, [])).count() == 0


def test_documents_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    texts = {r.doc_id: r.text for r in rows}
    seen = set()
    for r in sorted(deduplicated_lines(spark, f"{data_dir}/sf0.001").collect(), key=lambda r: r.doc_id):
        for n, line in enumerate(texts[r.doc_id].split("\n")):
            if len(line.split()) >= 50:
                assert (n in r.deleted_lines) == (line in seen)
                seen.add(line)
