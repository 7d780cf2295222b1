"""Run snapshots: columnar tables written under a run id and served from there.

Layout under ``<root>/<run_id>/<area>/``:

* ``attempt=<id>/<part>=<name>/`` -- Parquet written by one job attempt, one
  partition directory per block (or draft).  One partitioned write produces
  every block from a single scan of its input.
* ``_complete/`` -- a small Parquet table of (name, attempt) rows.  A name is
  complete only once its attempt's job has committed; readers follow these
  markers, so output of an interrupted attempt is never read.

Nothing is overwritten: a run that is already complete is refused, and a
resumed run writes only the names that are not yet complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_id() -> str:
    """A fresh, sortable run id."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class RunExistsError(FileExistsError):
    """Raised when a run id already holds complete output."""


class RunStore:
    """Snapshots of one run under ``root/run_id``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self._known: dict[str, dict[str, str]] = {}

    def area_path(self, area: str) -> str:
        return f"{self.root}/{self.run_id}/{area}"

    def completed(self, area: str) -> dict[str, str]:
        """name -> attempt for every complete name of the area.

        Markers are read once per area and kept up to date by ``write``.
        """
        if area not in self._known:
            try:
                rows = self.spark.read.parquet(self.area_path(area) + "/_complete").collect()
            except AnalysisException:
                rows = []
            self._known[area] = {r["name"]: r["attempt"] for r in rows}
        return dict(self._known[area])

    def write(
        self,
        df: DataFrame,
        area: str,
        part_col: str,
        names: list[str],
        resume: bool = False,
        single_file: bool = False,
    ) -> dict[str, str]:
        """Write ``df`` partitioned by ``part_col`` for the given names.

        Every row of ``df`` must belong to one of ``names``.
        Without ``resume`` a run that already holds any complete name is refused.
        With ``resume`` complete names are skipped and the rest written afresh.
        ``single_file`` gathers each name into one file (one task per name), for
        small outputs that other tools read as a single file.
        """
        done = self.completed(area)
        if done and not resume:
            raise RunExistsError(f"run {self.run_id} already has {area}: {sorted(done)}")
        pending = [n for n in names if n not in done]
        if pending:
            attempt = uuid.uuid4().hex
            # Filter only when resuming: a filter on the partition column would be
            # pushed into the producing projections and repeat their work.
            rows = df if len(pending) == len(names) else df.filter(F.col(part_col).isin(pending))
            if single_file:
                rows = rows.repartition(len(pending), part_col)
            (
                rows.write.partitionBy(part_col)
                .mode("errorifexists")
                .parquet(f"{self.area_path(area)}/attempt={attempt}")
            )
            marks = self.spark.createDataFrame(
                [(n, attempt) for n in pending], "name string, attempt string"
            )
            marks.coalesce(1).write.mode("append").parquet(self.area_path(area) + "/_complete")
            done = {**done, **{n: attempt for n in pending}}
            self._known[area] = dict(done)
        return done

    def read(self, area: str, part_col: str, name: str, schema) -> DataFrame:
        """Rows of one complete name, read back from its snapshot."""
        done = self.completed(area)
        if name not in done:
            raise KeyError(f"{area} {name!r} is not complete in run {self.run_id}")
        path = f"{self.area_path(area)}/attempt={done[name]}"
        return self.spark.read.schema(schema).parquet(path).filter(F.col(part_col) == name)

    def read_all(self, area: str, part_col: str, schema) -> DataFrame:
        """Rows of every complete name of the area, as one frame and one scan.

        Attempt folders are read together; a filter on the attempt and name
        partition columns keeps each name's committed attempt only.
        """
        done = self.completed(area)
        if not done:
            return self.spark.createDataFrame([], schema)
        base = self.area_path(area)
        by_attempt: dict[str, list[str]] = {}
        for name, attempt in done.items():
            by_attempt.setdefault(attempt, []).append(name)
        keep = None
        for attempt, names in by_attempt.items():
            cond = (F.col("attempt") == attempt) & F.col(part_col).isin(names)
            keep = cond if keep is None else keep | cond
        full = _with_attempt(self.spark, schema)
        paths = [f"{base}/attempt={a}" for a in sorted(by_attempt)]
        return self.spark.read.schema(full).option("basePath", base).parquet(*paths).filter(keep).drop("attempt")


def _with_attempt(spark: SparkSession, schema):
    struct = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    return StructType([*struct.fields, StructField("attempt", StringType())])


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from these files, so losing an executor repeats no earlier
    work, and a table used several times is computed once.
    """
    path = f"{shared_root(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
