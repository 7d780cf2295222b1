"""Score sheet jobs: merge per-group maps of learner code to score."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.operators.maps import (
    alternating_fold_maps,
    explode_entries,
    latest_maps,
    normalized_key,
    sum_maps,
)
from feedviews.plans.learning import feed_path

SHEET_ORDER = ["scored_at", "sheet_id"]


def read_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(feed_path(tables_dir, "score_maps"))


def score_map_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: learner -> sum of the learner's scores over the group's sheets."""
    return sum_maps(read_sheets(spark, tables_dir), ["group_id"], "score_map", "totals")


def score_map_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: learner -> score on the latest sheet that has the learner."""
    return latest_maps(read_sheets(spark, tables_dir), ["group_id"], "score_map", SHEET_ORDER, "latest")


def score_map_ordered_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: learner -> fold of scores in sheet order with ``v - a``."""
    return alternating_fold_maps(
        read_sheets(spark, tables_dir), ["group_id"], "score_map", SHEET_ORDER, "scored_at", "folded"
    )


def score_map_global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner over all groups: total score and sheets with a score."""
    rows = explode_entries(read_sheets(spark, tables_dir), [], "score_map").filter(F.col("_k").isNotNull())
    return rows.groupBy(F.col("_k").alias("learner")).agg(
        F.sum("_v").alias("total"), F.count("_v").alias("sheets")
    )


def score_totals_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and learner, codes differing in case or spaces merged."""
    rows = explode_entries(read_sheets(spark, tables_dir), ["group_id"], "score_map", ["sheet_id"]).filter(
        F.col("_k").isNotNull()
    )
    per_sheet = rows.groupBy("group_id", normalized_key(F.col("_k")).alias("learner"), "sheet_id").agg(
        F.sum("_v").alias("_s"), F.count("_v").alias("_n")
    )
    return per_sheet.groupBy("group_id", "learner").agg(
        F.sum("_s").alias("total"),
        F.sum(F.when(F.col("_n") > 0, 1).otherwise(0)).cast("bigint").alias("sheets"),
    )


def learner_sketches(sheets: DataFrame, rsd: float) -> DataFrame:
    """Per group: a HyperLogLog sketch of its learner codes.

    A sketch grows with the codes it has seen, up to the size that ``rsd`` needs, so very
    many small groups take little memory.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches pass over empty texts; with a letter before it, every code counts.
    sketch = F.hll_sketch_agg(F.concat(F.lit("k"), "_k"), registers).alias("sketch")
    return explode_entries(sheets, ["group_id"], "score_map").groupBy("group_id").agg(sketch)


def approx_distinct_learners(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per group: HyperLogLog estimate of distinct learner codes."""
    sketches = learner_sketches(read_sheets(spark, tables_dir), rsd)
    return sketches.select("group_id", F.hll_sketch_estimate("sketch").cast("double").alias("estimate"))


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_SCORE_ENTRIES = """
entries AS (
  SELECT sheet_id, group_id, scored_at, e.key AS k, e.value AS v
  FROM (SELECT *, unnest(map_entries(score_map)) AS e FROM score_maps)
),
groups AS (SELECT DISTINCT group_id FROM score_maps)"""


def _per_group_map_sql(per_key: str, value: str, name: str) -> str:
    return f"""WITH {_SCORE_ENTRIES},
per_key AS ({per_key})
SELECT g.group_id,
  coalesce(map_from_entries(list({{'key': p.k, 'value': p.{value}}} ORDER BY p.k)
    FILTER (WHERE p.k IS NOT NULL)), MAP {{}}) AS {name}
FROM groups g LEFT JOIN per_key p ON g.group_id = p.group_id
GROUP BY g.group_id"""


SCORE_MAP_TOTALS_SQL = _per_group_map_sql(
    "SELECT group_id, k, sum(v) AS total FROM entries GROUP BY group_id, k", "total", "totals"
)

SCORE_MAP_LATEST_SQL = _per_group_map_sql(
    "SELECT group_id, k, arg_max_null(v, (scored_at, sheet_id)) AS latest FROM entries GROUP BY group_id, k",
    "latest", "latest",
)

SCORE_MAP_ORDERED_FOLD_SQL = _per_group_map_sql(
    """SELECT group_id, k, sum(CASE WHEN v IS NULL THEN NULL WHEN after % 2 = 0 THEN v ELSE -v END) AS folded
    FROM (
      SELECT *, count(v) OVER (PARTITION BY group_id, k ORDER BY scored_at DESC, sheet_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after
      FROM entries
    ) GROUP BY group_id, k""",
    "folded", "folded",
)

SCORE_MAP_GLOBAL_TOTALS_SQL = f"""WITH {_SCORE_ENTRIES}
SELECT k AS learner, sum(v) AS total, count(v) AS sheets FROM entries GROUP BY k"""

SCORE_TOTALS_NORMALIZED_SQL = f"""WITH {_SCORE_ENTRIES},
norm AS (
  SELECT group_id, sheet_id, v,
    translate(regexp_replace(k, '^\\s+|\\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz',
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS learner
  FROM entries
)
SELECT group_id, learner, sum(v) AS total, count(DISTINCT CASE WHEN v IS NOT NULL THEN sheet_id END) AS sheets
FROM norm GROUP BY group_id, learner"""
