"""Text files of a feed, line by line, with their line numbers.

Spark reads a large file in several pieces at once, and a piece does not know how many
lines came before it.  So the lines of every piece are counted first; the counts before a
piece, summed over its file, turn the place of a line in its piece into its line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedviews.sources.snapshots import stored


def _decoded(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _file_name(path: Column) -> Column:
    """The path below the read folder, or the value of a ``file_name=`` folder, whose files are one file's parts."""
    return F.when(path.contains("file_name="), _decoded(F.regexp_extract(path, "file_name=([^/]*)", 1))).otherwise(path)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the UTF-8 files in ``folder`` and the folders below it.

    Returns file_name, line_no (from 1), received_at (when the file was last changed) and
    line, the columns that the feed jobs expect of their input tables.  Only a line feed
    ends a line; carriage returns, spaces and empty lines are kept.  A file may also be a
    folder ``file_name=<name>`` with parts that follow each other in the order of their
    names, which is how Spark writes a large file.
    """
    root = folder.rstrip("/")
    scan = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
    below = F.substring_index(_decoded(F.col("_metadata.file_path")), root.split(":", 1)[-1] + "/", -1)
    # The lines are written once: their ids then stay the same for both uses.
    lines = stored(
        scan.select(
            below.alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("value").alias("line"),
        ),
        "text-lines",
    )
    pieces = lines.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    pieces = pieces.withColumn("file_name", _file_name(F.col("_path")))
    before = Window.partitionBy("file_name").orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).drop("_lines")
    # Written first, the pieces have a known size: unless there are very many, Spark joins them without moving the lines.
    pieces = stored(pieces, "text-pieces")
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(pieces, ["_path", "_start"]).select("file_name", line_no.alias("line_no"), "received_at", "line")


def load_tables(spark: SparkSession, folders: dict[str, str], tables_dir: str) -> None:
    """Load each feed's files into ``<tables_dir>/<table>.parquet``, from which all jobs can run.

    ``folders`` maps a table name (``envelope_lines``, ``record_lines``, ``hr_lines``) to
    the folder of its files.  A table that exists already is refused.
    """
    for table, folder in folders.items():
        read_text_files(spark, folder).write.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
