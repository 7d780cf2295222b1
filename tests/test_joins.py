"""The hot-key left join equals the plain left join, row for row."""

import random
from collections import Counter

from pyspark.sql import functions as F

from feedviews.operators.joins import JoinNode, hot_keys, join_tree, left_join


def _sides(spark):
    rng = random.Random(7)
    parents = [(f"p{i}", f"name{i}") for i in range(40)] + [("hot", "H1"), ("hot", "H2"), (None, "nokey")]
    children = [(f"c{i}", "hot") for i in range(300)]
    children += [(f"d{i}", f"p{rng.randrange(60)}") for i in range(200)]
    children += [("orphan", "zzz"), ("nullfk", None), ("c1", "hot")]
    left = spark.createDataFrame(parents, "pid string, pname string")
    right = spark.createDataFrame(children, "cid string, fk string")
    return left, right


def test_hot_keys_are_bounded_and_found(spark):
    _, right = _sides(spark)
    assert hot_keys(right, "fk", 0.2) == ["hot"]
    assert len(hot_keys(right, "fk", 0.01)) <= 100


def test_salted_join_equals_plain_join(spark):
    left, right = _sides(spark)
    plain = Counter(map(tuple, left.join(right, left["pid"] == right["fk"], "left").collect()))
    salted = Counter(map(tuple, left_join(left, right, "pid", "fk", hot_share=0.2).collect()))
    assert salted == plain
    assert salted[("hot", "H1", "c1", "hot")] == 2
    assert salted[(None, "nokey", None, None)] == 1


def test_join_tree_multiplies_sibling_branches(spark):
    root = spark.createDataFrame([("a",), ("b",)], "id string")
    x = spark.createDataFrame([("a", 1), ("a", 2)], "id string, x int")
    y = spark.createDataFrame([("a", 10), ("a", 20), ("a", 30)], "id string, y int")
    tree = (JoinNode("root", "id", "x", "id"), JoinNode("root", "id", "y", "id"))
    rows = join_tree({"root": root, "x": x, "y": y}, "root", tree).collect()
    assert sum(1 for r in rows if r["root__id"] == "a") == 6
    assert [tuple(r) for r in rows if r["root__id"] == "b"] == [("b", None, None, None, None)]


def test_composite_keys_with_hot_pairs(spark):
    left = spark.createDataFrame(
        [("p1", "a", 1), ("p1", "b", 2), ("p2", "a", 3), (None, "a", 4), ("p1", None, 5)],
        "lk1 string, lk2 string, lv int",
    )
    right_rows = [("p1", "a", i) for i in range(60)] + [("p2", "a", 100), ("p1", "b", 101), (None, "a", 102)]
    right = spark.createDataFrame(right_rows, "rk1 string, rk2 string, rv int")
    plain = left.join(right, (left["lk1"] == right["rk1"]) & (left["lk2"] == right["rk2"]), "left")
    got = left_join(left, right, ["lk1", "lk2"], ["rk1", "rk2"], hot_share=0.2)
    assert got.columns == plain.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))


def test_hot_keys_on_two_levels_read_each_table_once(spark, tmp_path):
    rows = {
        "a": spark.range(50).selectExpr("cast(id as string) id"),
        "b": spark.range(400).selectExpr("cast(id as string) id", "cast(if(id % 2 = 0, 7, id % 60) as string) a_id"),
        "c": spark.range(900).selectExpr("cast(id as string) id", "cast(if(id % 3 = 0, 10, id % 500) as string) b_id"),
    }
    blocks = {}
    for name, frame in rows.items():
        frame.union(frame.limit(3)).write.parquet(str(tmp_path / name))
        blocks[name] = spark.read.parquet(str(tmp_path / name))
    nodes = (JoinNode("a", "id", "b", "a_id", (JoinNode("b", "id", "c", "b_id"),)),)
    salted = join_tree(blocks, "a", nodes)
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3 and "_salt_r" in plan
    assert "monotonically_increasing_id" not in plan
    assert sorted(map(str, salted.collect())) == sorted(map(str, join_tree(blocks, "a", nodes, hot_share=None).collect()))


def test_full_outer_join_with_hot_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("d", 5)], "k string, l int")
    right = spark.createDataFrame([("a", i) for i in range(40)] + [("c", 50), ("c", 51), (None, 52), ("b", 53)], "r_k string, r int")
    expected = Counter(map(tuple, left.join(right, F.col("k") == F.col("r_k"), "full").collect()))
    for hot in ([], ["a"], ["a", "c"]):
        joined = left_join(left, right, "k", "r_k", hot=hot, keep_right=True)
        assert Counter(map(tuple, joined.collect())) == expected
