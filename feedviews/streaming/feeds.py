"""Streaming jobs over the training feeds and score sheets.

Every job takes a streaming DataFrame (for example a file source over a landing
folder) and returns a started ``StreamingQuery`` whose checkpoint makes restarts
lose and repeat nothing.  ``read_*`` functions return the resulting tables.

Rows that are only routed go to Spark's file sink, which writes each of them exactly
once.  Results that change over time are appended per micro-batch as the new values
of the keys it touched, and readers take each key's newest value; a micro-batch that
is repeated after a failure appends the same values again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedviews.operators.current import latest_versions, stored_versions, version_rank
from feedviews.operators.maps import assemble_maps
from feedviews.operators.routing import NESTED_BLOCKS, BlockSpec, route_records
from feedviews.plans import current_state
from feedviews.sources import flat
from feedviews.sources.envelopes import explode_records, parse_envelopes

LINE_SCHEMA = "file_name string, line_no bigint, received_at timestamp, line string"
SHEET_SCHEMA = "sheet_id bigint, group_id bigint, score_map map<string,double>, scored_at timestamp"
INGEST_COLUMNS = [
    "block", "file_name", "line_no", "record_index", "received_at",
    "endPoint", "trainingObjectId", "learningName", "sessionObjectId", "sessionName",
    "trainingFk", "priceObjectId", "priceAmount", "sessionFk",
]
INGEST_SCHEMA = (
    "block string, file_name string, line_no bigint, record_index int, received_at timestamp, "
    "endPoint string, trainingObjectId string, learningName string, sessionObjectId string, "
    "sessionName string, trainingFk string, priceObjectId string, priceAmount string, sessionFk string"
)
# Lines that are no envelope are kept as rows of a block of their own.
MALFORMED = BlockSpec("malformed", ("endPoint",), id_field="endPoint")
FLAT_INGEST_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp, block string, object_id string, "
    "name string, parent_fk string, amount string, rejected_line string, reason string"
)
HOURLY_SCHEMA = "block string, window_start timestamp, window_end timestamp, records bigint, batch_id bigint"
SCORE_STATE_SCHEMA = "group_id bigint, _k string, _total double, batch_id bigint"
STREAMED_SCHEMA = current_state.CURRENT_SCHEMA + ", batch_id bigint"
DRAFT_SCHEMA = ", ".join(
    f"{c} string" for c in ["formation", "formationId", "sessionId", "nomSession", "prixCatalogueId", "prix"]
) + ", batch_id bigint"


def file_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing``, oldest first, as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _started(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _append_rows(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write a stream's rows through the file sink, one folder per block."""
    writer = rows.writeStream.format("parquet").option("path", path).partitionBy("block")
    return _started(writer, checkpoint, available_now)


def _append_changes(values: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append the new value of every key that a micro-batch changed, with its batch_id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return _started(values.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)


# ---------------------------------------------------------------- nested feed


def _routed(lines: DataFrame) -> DataFrame:
    return route_records(explode_records(parse_envelopes(lines), first_values=False), NESTED_BLOCKS)


def start_feed_ingest(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append routed records to the per-block tables, and malformed lines to one of their own."""
    marker = F.array(F.create_map(F.lit("endPoint"), F.lit(MALFORMED.name)))
    parsed = parse_envelopes(lines).withColumn("malformed", ~F.col("is_envelope"))
    parsed = parsed.withColumn("value", F.when(F.col("malformed"), marker).otherwise(F.col("value")))
    records = explode_records(parsed.withColumn("is_envelope", F.lit(True)), first_values=False)
    keep = ("file_name", "line_no", "record_index", "received_at", "malformed")
    rows = route_records(records, (*NESTED_BLOCKS, MALFORMED), keep=keep)
    # A record may call itself what marks malformed lines; it belongs to no block.
    rows = rows.filter(F.col("malformed") == (F.col("block") == MALFORMED.name))
    return _append_rows(rows.select(*INGEST_COLUMNS), f"{out_root}/blocks", checkpoint, available_now)


def _ingested(spark: SparkSession, out_root: str) -> DataFrame:
    return stored_versions(spark, f"{out_root}/blocks", INGEST_SCHEMA).select(*INGEST_COLUMNS)


def read_ingested_blocks(spark: SparkSession, out_root: str) -> DataFrame:
    return _ingested(spark, out_root).filter(F.col("block") != MALFORMED.name)


def read_malformed_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Malformed lines per file."""
    lines = _ingested(spark, out_root).filter(F.col("block") == MALFORMED.name)
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed"))


def start_current_state(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current-state table up to date.

    The newest version per (block, object id) is a streaming aggregation whose
    state lives in the checkpoint; each micro-batch appends only the objects
    it saw, so a batch costs what it holds, not the size of the whole state.
    """
    newest = latest_versions(current_state.versioned_rows(_routed(lines)), current_state.OBJECT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("block").parquet(f"{out_root}/current")

    return _started(newest.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)


def read_current_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest version of every object."""
    return current_state.current_table(spark, f"{out_root}/current").select(*current_state.CURRENT_COLUMNS)


def start_learning_draft(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current-state table and the learning draft built on it up to date.

    Each micro-batch appends its versions, then the new draft rows of the trainings that
    it touches: those it holds, and those its sessions and prices belong to or ever did.
    Other trainings keep the rows they have.
    """
    spark = lines.sparkSession
    current, draft = f"{out_root}/current", f"{out_root}/draft"

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        # Versions are appended as they were parsed: ranking them here would deal them into many small files.
        current_state.versioned_rows(_routed(batch)).select("*", number).write.mode("append").partitionBy("block").parquet(current)
        objects = _objects(stored_versions(spark, current, STREAMED_SCHEMA)).persist()
        try:
            touched = _touched_trainings(objects, objects.filter(F.col("last_batch") >= batch_id))
            trainings = _of_block(objects, "training").join(touched, "object_id", "left_semi")
            family = trainings.unionByName(objects.filter("block != 'training'"))
            current_state.current_draft(family).select("*", number).write.mode("append").parquet(draft)
        finally:
            objects.unpersist()

    return _started(lines.writeStream.foreachBatch(handle), checkpoint, available_now)


def _objects(versions: DataFrame) -> DataFrame:
    """One row per object, from one pass over its versions: the newest one's fields, every
    parent it has had, and the last micro-batch that held it."""
    newest = F.max_by(F.struct("name", "parent_fk", "priceAmount"), version_rank()).alias("_v")
    ever = F.collect_set("parent_fk").alias("parents")
    grouped = versions.groupBy(*current_state.OBJECT).agg(newest, ever, F.max("batch_id").alias("last_batch"))
    return grouped.select(*current_state.OBJECT, "_v.*", "parents", "last_batch")


def _of_block(rows: DataFrame, block: str) -> DataFrame:
    return rows.filter(F.col("block") == block)


def _parents_of(children: DataFrame) -> DataFrame:
    """Parents that the given objects have or had, as object_id."""
    return children.select(F.explode("parents").alias("object_id"))


def _touched_trainings(objects: DataFrame, changed: DataFrame) -> DataFrame:
    """Ids of trainings whose draft rows may differ after the given objects changed."""
    of_prices = _parents_of(_of_block(changed, "price")).distinct()
    sessions = _of_block(objects, "session").join(of_prices, "object_id", "left_semi")
    parents = _parents_of(sessions.unionByName(_of_block(changed, "session")))
    return _of_block(changed, "training").select("object_id").unionByName(parents).distinct()


def read_published_draft(spark: SparkSession, out_root: str) -> DataFrame:
    """The learning draft: each training's rows as the last micro-batch that touched it left them."""
    log = stored_versions(spark, f"{out_root}/draft", DRAFT_SCHEMA)
    last = log.groupBy(F.col("formationId").alias("_id")).agg(F.max("batch_id").alias("_last"))
    rows = log.join(last, (F.col("formationId") == F.col("_id")) & (F.col("batch_id") == F.col("_last")), "left_semi")
    # Current objects are unique, so equal rows come from a repeated micro-batch.
    return rows.drop("batch_id").distinct()


def start_hourly_volume(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running record counts per block and hour of arrival.

    No watermark: a line arriving late still updates its hour.  The state holds
    one counter per block and hour, which the fixed arrival window bounds.
    """
    counts = _routed(lines).groupBy("block", F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records")
    ).select("block", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    return _append_changes(counts, f"{out_root}/hourly", checkpoint, available_now)


def read_hourly_volume(spark: SparkSession, out_root: str) -> DataFrame:
    """Latest count of every (block, hour)."""
    log = stored_versions(spark, f"{out_root}/hourly", HOURLY_SCHEMA)
    best = F.max_by(F.struct("window_end", "records"), "batch_id").alias("_b")
    return log.groupBy("block", "window_start").agg(best).select(
        "block", "window_start", "_b.window_end", "_b.records"
    )


# ---------------------------------------------------------------- flat feed


def start_flat_ingest(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append flat records to the per-block tables in canonical layout, and
    unusable lines with their reason."""
    parsed = flat.parse_flat_lines(lines, first_values=False)
    parsed = parsed.withColumn("reason", flat.quarantine_reason(parsed))
    parsed = parsed.withColumn("rejected_line", F.when(F.col("reason").isNotNull(), F.col("line")))
    rows = flat.canonical_rows(parsed, routed_only=False).select(*_names(FLAT_INGEST_SCHEMA))
    return _append_rows(rows, f"{out_root}/flat", checkpoint, available_now)


def _names(schema: str) -> list[str]:
    return [c.split(" ")[0] for c in schema.split(", ")]


def read_flat_ingest(spark: SparkSession, out_root: str) -> DataFrame:
    rows = stored_versions(spark, f"{out_root}/flat", FLAT_INGEST_SCHEMA).filter(F.col("block").isNotNull())
    return rows.select(*_names(FLAT_INGEST_SCHEMA)).drop("rejected_line", "reason")


def read_flat_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    rows = stored_versions(spark, f"{out_root}/flat", FLAT_INGEST_SCHEMA).filter(F.col("reason").isNotNull())
    return rows.select("file_name", "line_no", "received_at", F.col("rejected_line").alias("line"), "reason")


# ---------------------------------------------------------------- score sheets


def start_score_totals(sheets: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running per-(group, learner) totals kept in checkpointed state.

    Groups whose maps are NULL or empty keep a NULL-key entry so that they
    still appear with an empty map.
    """
    per_key = sheets.select("group_id", F.explode_outer("score_map").alias("_k", "_v")).groupBy(
        "group_id", "_k"
    ).agg(F.sum("_v").alias("_total"))
    return _append_changes(per_key, f"{out_root}/score_totals", checkpoint, available_now)


def read_score_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Per group: learner -> total, from the latest state of every key."""
    log = stored_versions(spark, f"{out_root}/score_totals", SCORE_STATE_SCHEMA)
    newest = F.max(F.struct("batch_id", "_total"))
    latest = log.groupBy("group_id", "_k").agg(newest.alias("_n")).select("group_id", "_k", "_n._total")
    return assemble_maps(latest, ["group_id"], "_total", "totals")
