"""Nested JSON feed: envelope lines to one row per record.

An envelope line is ``{"source": S, "autre": A, "value": [record, ...]}``.  Every
line is read under a fixed envelope schema (never inferred).  Lines that are not
one JSON object are counted as malformed instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedviews.functions.columns import first_value_per_key, sole_value, strict_json
from feedviews.functions.exact_json import has_risky_number, parse_envelope_exact

# The fixed envelope type.
ENVELOPE_SCHEMA = "struct<source: string, autre: string, value: array<map<string,string>>>"

LINE_COLUMNS = ["file_name", "line_no", "received_at", "line"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a feed table: file_name, line_no, received_at, line."""
    return spark.read.parquet(path)


def parse_envelopes(lines: DataFrame, exact: Column | None = None) -> DataFrame:
    """Adds is_envelope, source, autre and value (array of record maps).

    One pass: each line is checked once for bare numbers the JVM parser would
    rewrite.  Those lines, and the rare lines the JVM parser rejects (not one JSON
    object, or a ``value`` that is not an array of objects), go to the exact
    Arrow-batched parser; other lines reach it as NULL, which costs nothing to
    ship.  All remaining lines are parsed on the JVM.  ``exact``
    overrides which lines take the exact parser (``F.lit(False)`` for a feed
    known to quote its numbers skips the check).
    """
    choice = has_risky_number(F.col("line")) if exact is None else exact
    staged = lines.withColumn("_risky", choice)
    staged = staged.withColumn("_s", F.when(~F.col("_risky"), strict_json(F.col("line"), ENVELOPE_SCHEMA, "_corrupt")))
    fits = F.when(F.col("_s._corrupt").isNull(), sole_value(F.col("_s")))
    staged = staged.withColumn("_s", fits).withColumn("_exact", F.col("_s").isNull())
    staged = staged.withColumn("_p", parse_envelope_exact(F.when(F.col("_exact"), F.col("line"))))
    exact_col = F.col("_exact")
    return staged.select(
        *lines.columns,
        F.when(exact_col, F.col("_p.is_object")).otherwise(F.lit(True)).alias("is_envelope"),
        F.when(exact_col, F.col("_p.source")).otherwise(F.col("_s.source")).alias("source"),
        F.when(exact_col, F.col("_p.autre")).otherwise(F.col("_s.autre")).alias("autre"),
        F.when(exact_col, F.col("_p.value")).otherwise(F.col("_s.value")).alias("value"),
    )


def explode_records(envelopes: DataFrame, first_values: bool = True) -> DataFrame:
    """One row per JSON-object element of ``value``; positions count null elements.

    Keeps every input column except line and value, adding record_index and
    record (map of attribute to text).  With ``first_values`` a repeated
    attribute keeps only its first value; without it the map may hold repeats,
    which is enough for jobs that only look attributes up (a lookup finds the
    first) and spares rebuilding every map.
    """
    keep = [c for c in envelopes.columns if c not in ("line", "value", "is_envelope")]
    exploded = (
        envelopes.filter(F.col("is_envelope"))
        .select(*keep, F.posexplode("value").alias("record_index", "_rec"))
        .filter(F.col("_rec").isNotNull())
    )
    record = first_value_per_key(F.col("_rec")) if first_values else F.col("_rec")
    return exploded.select(*keep, "record_index", record.alias("record"))


def read_records(spark: SparkSession, path: str, first_values: bool = True) -> DataFrame:
    """file_name, line_no, received_at, source, autre, record_index, record."""
    return explode_records(parse_envelopes(read_lines(spark, path)), first_values)


def parse_text_records(df: DataFrame, column: str, fields: list[str], keep: list[str] = ()) -> DataFrame:
    """Read a column of JSON object text under a fixed list of text fields.

    Missing attributes become NULL and other attributes are dropped; the
    ``keep`` columns are carried along.
    """
    schema = StructType([StructField(f, StringType()) for f in fields])
    parsed = df.select(*keep, F.from_json(column, schema).alias("_r"))
    return parsed.select(*keep, *[F.col("_r").getField(f).alias(f) for f in fields])
