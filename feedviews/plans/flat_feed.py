"""Flat tagged feed jobs, and jobs that combine it with the nested feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.operators.current import read_current, upsert, with_version
from feedviews.operators.routing import NESTED_BLOCKS, canonical
from feedviews.plans import learning
from feedviews.plans.current_state import OBJECT, late_versions
from feedviews.sources import flat
from feedviews.sources.envelopes import read_lines
from feedviews.sources.snapshots import RunStore

MERGED_COLUMNS = ["feed", "file_name", "line_no", "record_index", "block", "object_id", "name", "parent_fk", "amount"]
FLAT_SNAPSHOT_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp, object_id string, name string, "
    "parent_fk string, amount string, updatedAt string, block string"
)
FLAT_CURRENT_SCHEMA = (
    "block string, object_id string, name string, parent_fk string, amount string, updated_at timestamp, "
    "has_updated_at boolean, updated_at_rank timestamp, received_at timestamp, file_name string, "
    "line_no bigint, record_index int"
)


def parsed_flat(spark: SparkSession, tables_dir: str, first_values: bool = True) -> DataFrame:
    lines = read_lines(spark, learning.feed_path(tables_dir, "record_lines"))
    return flat.parse_flat_lines(lines, first_values=first_values)


def flat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed flat records in the canonical layout, with received_at and updatedAt.

    Routing only looks attributes up, so records may keep repeated keys (a
    lookup finds the first value).
    """
    return flat.canonical_rows(parsed_flat(spark, tables_dir, first_values=False).filter(F.col("is_object")))


def write_flat_snapshot(spark: SparkSession, tables_dir: str, store: RunStore) -> DataFrame:
    rows = flat_rows(spark, tables_dir).select(
        "file_name", "line_no", "received_at", "object_id", "name", "parent_fk", "amount", "updatedAt", "block"
    )
    store.write(rows, "flat_blocks", "block", list(flat.FLAT_TAGS))
    return store.read_all("flat_blocks", "block", FLAT_SNAPSHOT_SCHEMA)


def learning_blocks(rows: DataFrame) -> dict[str, DataFrame]:
    """Canonical rows as the learning draft's blocks, under nested field names."""
    b = F.col("block")
    return {
        "training": rows.filter(b == "training").select(
            F.col("object_id").alias("trainingObjectId"), F.col("name").alias("learningName")
        ),
        "session": rows.filter(b == "session").select(
            F.col("object_id").alias("sessionObjectId"),
            F.col("name").alias("sessionName"),
            F.col("parent_fk").alias("trainingFk"),
        ),
        "price": rows.filter(b == "price").select(
            F.col("object_id").alias("priceObjectId"),
            F.col("amount").alias("priceAmount"),
            F.col("parent_fk").alias("sessionFk"),
        ),
    }


def nested_canonical(rows: DataFrame) -> DataFrame:
    """Nested block rows in the canonical layout."""
    return canonical(rows, NESTED_BLOCKS)


def merged_rows(spark: SparkSession, tables_dir: str, store: RunStore) -> DataFrame:
    """Both feeds' routed rows as one canonical stream (UNION ALL)."""
    learning.write_block_snapshots(spark, tables_dir, store)
    nested = nested_canonical(learning.snapshot_rows(store)).select(
        F.lit("nested").alias("feed"), "file_name", "line_no", "record_index",
        "block", "object_id", "name", "parent_fk", "amount",
    )
    flat_part = write_flat_snapshot(spark, tables_dir, store).select(
        F.lit("flat").alias("feed"), "file_name", "line_no", F.lit(0).alias("record_index"),
        "block", "object_id", "name", "parent_fk", "amount",
    )
    return nested.unionByName(flat_part)


# ---------------------------------------------------------------- jobs


def read_flat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines that are JSON objects, with their type tag."""
    parsed = parsed_flat(spark, tables_dir).filter(F.col("is_object"))
    return parsed.select(
        "file_name", "line_no", F.col("record").getItem("endPoint").alias("end_point"), "record"
    )


def quarantine_bad_record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat lines that are not usable records, with the first failing reason.

    Accepted and rejected lines are written side by side under the run.
    """
    parsed = parsed_flat(spark, tables_dir)
    checked = parsed.withColumn("reason", flat.quarantine_reason(parsed)).select(
        "file_name", "line_no", "received_at", "line", "reason",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
    )
    store = learning.open_run(spark)
    store.write(checked, "record_check", "status", ["accepted", "rejected"])
    schema = "file_name string, line_no bigint, received_at timestamp, line string, reason string, status string"
    return store.read("record_check", "status", "rejected", schema).select("file_name", "line_no", "reason")


def flat_feed_to_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learning draft of the flat feed, block snapshots and draft saved per run."""
    store = learning.open_run(spark)
    rows = write_flat_snapshot(spark, tables_dir, store)
    return learning.write_draft(store, learning.learning_draft(learning_blocks(rows)), "learning_flat")


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested and flat routed rows as one canonical stream, duplicates kept."""
    return merged_rows(spark, tables_dir, learning.open_run(spark)).select(*MERGED_COLUMNS)


def combined_learning_draft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One learning draft over both feeds: children may attach across feeds."""
    store = learning.open_run(spark)
    rows = merged_rows(spark, tables_dir, store)
    return learning.write_draft(store, learning.learning_draft(learning_blocks(rows)), "learning_combined")


def flat_current_state(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the flat feed into a current-state table: latest version per id.

    ``table`` names the folder of a lasting table, which every delivery is merged
    into; without it the table belongs to the run.
    """
    store = learning.open_run(spark)
    rows = write_flat_snapshot(spark, tables_dir, store).filter(F.col("object_id").isNotNull())
    path = table or store.area_path("flat_current")
    upsert(path, with_version(rows).drop("updatedAt"), FLAT_CURRENT_SCHEMA, OBJECT)
    current = read_current(spark, path, FLAT_CURRENT_SCHEMA, OBJECT)
    return current.select("block", "object_id", "name", "parent_fk", "amount", "updated_at")


def flat_late_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-feed rows received after a newer version of the same object."""
    store = learning.open_run(spark)
    rows = write_flat_snapshot(spark, tables_dir, store).filter(F.col("object_id").isNotNull())
    return late_versions(with_version(rows)).drop("record_index")
