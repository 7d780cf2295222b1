"""Key-wise map merges against plain-Python folds."""

import datetime as dt
import random
from feedviews.plans import scores

SCHEMA = "id int, m map<string,double>, t timestamp, k bigint"
T0 = dt.datetime(2026, 1, 1)


def _sheets(spark):
    rows = [
        (1, {"lrn-04": 7.25, "lrn-11": 1.0, "lrn-20": 3.0}, T0, 1),
        (1, {"lrn-11": 8.75}, T0 + dt.timedelta(days=1), 2),
        (2, {"lrn-33": 0.5}, T0, 3),
        (3, None, T0, 4),
        (4, {}, T0, 5),
        (5, {"x": None, "y": 1.0}, T0, 6),
        (5, {"x": None, "y": None}, T0 + dt.timedelta(minutes=1), 7),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _as_dict(rows, col):
    return {r["id"]: dict(r[col]) for r in rows}


def test_sketches_of_small_groups_stay_small(spark):
    # Made-up sheets: one group of three learners (one code is empty), one without any.
    sheets = spark.createDataFrame([(1, {"a": 1.0, "": 2.0}), (1, {"a": 3.0, "b": None}), (2, {})], "group_id long, score_map map<string,double>")
    sketches = scores.learner_sketches(sheets, 0.01)
    got = sketches.selectExpr("group_id", "length(sketch)", "hll_sketch_estimate(sketch)").collect()
    assert {r[0]: r[2] for r in got} == {1: 3, 2: 0}
    assert max(r[1] for r in got) < 200
