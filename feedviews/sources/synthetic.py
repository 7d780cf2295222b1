"""Deterministic synthetic training feed of any size, generated in parallel.

For every i in 1..n: a training (id i); for even i two sessions (ids 3i and 5i)
of training i; for i divisible by 3 three prices ((3i, 4i), (5i, 8i),
(10i, 40i) as (id, amount)) of session i.  Session and price ids collide
across i, and many prices have no session, which exercises the draft joins.
Row counts have closed forms, so the generator doubles as a load test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_EVERY = 2
PRICE_EVERY = 3


def generate_records(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """One row per generated record: source (its block) and record (text map)."""
    ids = spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("i"))
    i = F.col("i")

    def text(c):
        return c.cast("string")

    training = F.array(
        F.create_map(
            F.lit("endPoint"), F.lit("training"),
            F.lit("trainingObjectId"), text(i),
            F.lit("learningName"), F.concat(F.lit("learningName_"), text(i)),
        )
    )
    sessions = F.when(
        i % SESSION_EVERY == 0,
        F.array(*[
            F.create_map(
                F.lit("endPoint"), F.lit("session"),
                F.lit("sessionObjectId"), text(i * k),
                F.lit("sessionName"), F.concat(F.lit("sessionName_"), text(i)),
                F.lit("trainingFk"), text(i),
            )
            for k in (3, 5)
        ]),
    ).otherwise(F.array())
    prices = F.when(
        i % PRICE_EVERY == 0,
        F.array(*[
            F.create_map(
                F.lit("endPoint"), F.lit("price"),
                F.lit("priceObjectId"), text(i * a),
                F.lit("priceAmount"), text(i * b),
                F.lit("sessionFk"), text(i),
            )
            for a, b in ((3, 4), (5, 8), (10, 40))
        ]),
    ).otherwise(F.array())
    records = ids.select(F.explode(F.concat(training, sessions, prices)).alias("record"))
    return records.select(F.col("record").getItem("endPoint").alias("source"), "record")
