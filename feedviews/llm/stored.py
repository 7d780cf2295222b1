"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from feedviews.sources.snapshots import shared_root


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from these files, so losing an executor repeats no earlier
    work, and a table used several times is computed once.
    """
    path = f"{shared_root(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def documents(spark, tables_dir: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
