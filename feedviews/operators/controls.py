"""Functional controls: named row checks run before a table is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_controls(df: DataFrame, controls: dict[str, Column]) -> DataFrame:
    """Adds ``failed`` (names of failed controls, in order) and ``accepted``.

    Each control is a pass condition; a condition that evaluates to NULL cannot
    be decided and counts as failed.
    """
    failures = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in controls.items()]
    failed = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return df.withColumn("failed", failed).withColumn("accepted", F.size("failed") == 0)
