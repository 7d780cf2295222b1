import os
from collections import Counter

from feedviews.plans.learning import build_blocks
from feedviews.sources.text_files import load_tables, read_text_files


def write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def test_lines_are_kept_and_numbered(spark, scratch):
    files = {"a.txt": b"x\r\n\n  y\t\n", "deep/er+ %2F é.txt": "ü\rz".encode(), "empty.txt": b"", "deep/blank.txt": b"\n"}
    for name, data in files.items():
        write(scratch, name, data)
    rows = sorted((r.file_name, r.line_no, r.line) for r in read_text_files(spark, scratch).collect())
    assert rows == sorted([("a.txt", 1, "x\r"), ("a.txt", 2, ""), ("a.txt", 3, "  y\t"), ("deep/er+ %2F é.txt", 1, "ü\rz"), ("deep/blank.txt", 1, "")])


def test_a_large_file_is_read_in_pieces(spark, scratch):
    write(scratch, "large.txt", b"".join(b"line %d\n" % i for i in range(1, 60_001)))
    for part in range(3):
        write(scratch, f"file_name=in%2Fparts.txt/part-{part}", b"".join(b"line %d\n" % i for i in range(1 + 500 * part, 501 + 500 * part)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        rows = read_text_files(spark, f"file:{scratch}").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert Counter(r.file_name for r in rows) == {"large.txt": 60_000, "in/parts.txt": 1500}
    assert all(r.line == f"line {r.line_no}" for r in rows)


def test_lines_are_numbered_where_they_are(spark, scratch):
    for name in ("a.txt", "b.txt"):
        write(scratch, name, b"".join(b"%s %d\n" % (name.encode(), i * i) for i in range(1, 30_001)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Far less than the lines take, and more than the list of their files.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        lines = read_text_files(spark, scratch)
        assert all(r.line == f"{r.file_name} {r.line_no ** 2}" for r in lines.collect())
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_a_job_runs_on_loaded_files(spark, scratch, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/envelope_lines.parquet").collect()
    texts = {}
    for r in sorted(table, key=lambda r: (r.file_name, r.line_no)):
        texts.setdefault(r.file_name, []).append(r.line + "\n")
    for name, lines in texts.items():
        write(f"{scratch}/in", name, "".join(lines).encode())
    load_tables(spark, {"envelope_lines": f"{scratch}/in"}, f"{scratch}/tables")
    loaded, direct = (Counter(map(tuple, build_blocks(spark, folder).collect())) for folder in (f"{scratch}/tables", f"{data_dir}/sf0.001"))
    assert loaded == direct
