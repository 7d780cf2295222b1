"""Generator, associative map merge, text records, JSON catalog, custom layouts."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from feedviews.operators.joins import JoinNode, join_tree
from feedviews.operators.packing import pack_envelopes
from feedviews.operators.projection import conform, conform_positional, project_paths, rename_columns
from feedviews.plans import catalog_views
from feedviews.sources import hr
from feedviews.sources.envelopes import parse_text_records
from feedviews.sources.synthetic import generate_records

T0 = dt.datetime(2026, 1, 1)


def _draft_rows(spark, n):
    recs = generate_records(spark, n)
    blocks = {}
    for name, fields in [("training", ["trainingObjectId", "learningName"]),
                         ("session", ["sessionObjectId", "sessionName", "trainingFk"]),
                         ("price", ["priceObjectId", "priceAmount", "sessionFk"])]:
        blocks[name] = recs.filter(F.col("source") == name).select(
            *[F.col("record").getItem(f).alias(f) for f in fields]
        )
    tree = (JoinNode("training", "trainingObjectId", "session", "trainingFk",
                     children=(JoinNode("session", "sessionObjectId", "price", "sessionFk"),)),)
    counts = {k: v.count() for k, v in blocks.items()}
    return counts, join_tree(blocks, "training", tree).count()


def test_generator_counts(spark):
    for n, expected, draft in [(30, (30, 30, 30), 57), (1000, (1000, 1000, 999), 1898)]:
        counts, rows = _draft_rows(spark, n)
        assert (counts["training"], counts["session"], counts["price"]) == expected
        assert rows == draft == n + n // 2 + 2 * (n // 6) + 2 * (n // 30)


def test_pack_then_explode_gives_back_the_records(spark):
    recs = generate_records(spark, 200, partitions=3)
    packed = pack_envelopes(recs, "source", "record", batch=7)
    sizes = [r["record_count"] for r in packed.collect()]
    assert all(1 <= s <= 7 for s in sizes)
    back = packed.select("source", F.explode("value").alias("r")).select(
        "source", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("r")))).alias("j")
    )
    orig = recs.select("source", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("record")))).alias("j"))
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_text_records_and_projections(spark):
    # Made-up JSON text lines for the test.
    df = spark.createDataFrame([(1, '{"a": "x", "b": 2, "c": "drop"}'), (2, '{"b": null}'), (3, "oops")],
                               "n int, line string")
    rows = parse_text_records(df, "line", ["a", "b", "z"], keep=["n"]).orderBy("n").collect()
    assert [tuple(r) for r in rows] == [(1, "x", "2", None), (2, None, None, None), (3, None, None, None)]
    swapped = rename_columns(spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"), {"a": "b", "b": "a", "q": "z"})
    assert swapped.columns == ["b", "a", "c"]
    assert conform(swapped, ["c", "b"]).collect()[0].asDict() == {"c": 3, "b": 1}
    assert conform_positional(swapped, ["x", "y"]).collect()[0].asDict() == {"x": 1, "y": 2}
    joined = spark.createDataFrame([("1", "v")], "B__f string, C__g string")
    assert project_paths(joined, {"out": "$..B.f", "o2": "C.g"}).columns == ["out", "o2"]


def test_json_catalog_and_custom_layout(spark, tmp_path):
    path = tmp_path / "catalog.json"
    # A made-up two-entry catalog in a multi-line JSON array.
    path.write_text(json.dumps([
        {"entity": "a", "needs": "X", "mapping": {"o": "X.f"}},
        {"entity": "b", "needs": "X,Y", "mapping": {"p": "$..Y.g"}},
    ], indent=2))
    rows = catalog_views.read_catalog_json(spark, str(path)).orderBy("entity").collect()
    assert [(r["entity"], r["needs"], dict(r["mapping"])) for r in rows] == [
        ("a", "X", {"o": "X.f"}), ("b", "X,Y", {"p": "$..Y.g"})
    ]
    lines = spark.createDataFrame(
        [("f", 1, "CUST|7|ann|INIT"), ("f", 2, "CUST|8|bob|HIST"), ("f", 3, "ORD|7|o1|x|INIT")],
        "file_name string, line_no bigint, line string",
    )
    layouts = {"CUST": ("name",), "ORD": ("orderId", "status")}
    got = hr.block_rows(hr.tokenize(lines, layouts, sep="|"), layouts, tags=("INIT",)).collect()
    assert [(r["block"], r["igg"], r["name"], r["orderId"], r["status"]) for r in got] == [
        ("CUST", "7", "ann", None, None), ("ORD", "7", None, "o1", "x")
    ]
