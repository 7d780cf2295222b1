"""Quality, reconciliation and profiling reports over the nested training feed.

Reports that look at block rows more than once read them from a block snapshot
written once per run, so the feed's JSON is parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.functions.columns import amount_value, is_readable_amount, iso_instant
from feedviews.operators.controls import apply_controls
from feedviews.operators.packing import pack_envelopes
from feedviews.operators.routing import NESTED_BLOCKS, canonical
from feedviews.plans import learning
from feedviews.sources.envelopes import parse_envelopes, read_lines, read_records

POSITION = learning.POSITION
HOT_SHARE = 0.01
OVERSIZED_RECORDS = 1000
DAY_SECONDS = 86400


def _snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = learning.open_run(spark)
    learning.write_block_snapshots(spark, tables_dir, store)
    return learning.snapshot_rows(store)


def _block(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(F.col("block") == name)


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_envelopes(read_lines(spark, learning.feed_path(tables_dir, "envelope_lines")))


# ---------------------------------------------------------------- line level


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, envelopes, malformed, records and where records went.

    Counted per line from the parsed array, without exploding records, then
    summed per file (a partial aggregate, so a large file does not skew it).
    """
    env = _envelopes(spark, tables_dir)
    value = F.coalesce(F.col("value"), F.array())

    def routed_to(name: str) -> Column:
        return F.size(F.filter(value, lambda e: e.isNotNull() & (e.getItem("endPoint") == name)))

    records = F.size(F.filter(value, lambda e: e.isNotNull()))
    per_line = env.select(
        "file_name",
        F.col("is_envelope").cast("int").alias("env"),
        records.alias("records"),
        *[routed_to(s.name).alias(f"to_{s.name}") for s in NESTED_BLOCKS],
    )
    to_cols = [f"to_{s.name}" for s in NESTED_BLOCKS]
    out = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("env").cast("bigint").alias("envelopes"),
        F.sum(1 - F.col("env")).cast("bigint").alias("malformed"),
        F.sum("records").cast("bigint").alias("records"),
        *[F.sum(c).cast("bigint").alias(c) for c in to_cols],
    )
    routed = sum((F.col(c) for c in to_cols[1:]), F.col(to_cols[0]))
    return out.withColumn("unrouted", F.col("records") - routed)


def feed_volume_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per envelope source, target block and UTC day of arrival.

    Shows which sources deliver which record types (bulk envelopes mix them)
    and how much lands nowhere (block 'unrouted').  Counted per line from the
    parsed array, without exploding records.
    """
    env = _envelopes(spark, tables_dir).filter(F.col("is_envelope"))
    value = F.coalesce(F.col("value"), F.array())
    names = [s.name for s in NESTED_BLOCKS]

    def routed_to(name: str) -> Column:
        return F.size(F.filter(value, lambda e: e.isNotNull() & (e.getItem("endPoint") == name)))

    counts = {n: routed_to(n) for n in names}
    counts["unrouted"] = F.size(
        F.filter(value, lambda e: e.isNotNull() & ~F.coalesce(e.getItem("endPoint").isin(names), F.lit(False)))
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / DAY_SECONDS).cast("int"))
    per_line = env.select("source", day.alias("day"), *[c.alias(n) for n, c in counts.items()])
    per_day = per_line.groupBy("source", "day").agg(*[F.sum(n).alias(n) for n in counts])
    long = F.explode(F.array(*[F.struct(F.lit(n).alias("block"), F.col(n).cast("bigint").alias("records"))
                               for n in counts]))
    return per_day.select("source", "day", long.alias("b")).select(
        "source", "day", "b.block", "b.records"
    ).filter(F.col("records") > 0)


def quarantine_bad_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot feed any block, with the first failing reason.

    Accepted and quarantined lines are written side by side under the run, in
    one pass over the feed.
    """
    env = _envelopes(spark, tables_dir).withColumn("reason", quarantine_reason())
    checked = env.select(
        "file_name", "line_no", "received_at", "line", "reason",
        F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined").alias("status"),
    )
    store = learning.open_run(spark)
    store.write(checked, "envelope_check", "status", ["accepted", "quarantined"])
    schema = "file_name string, line_no bigint, received_at timestamp, line string, reason string, status string"
    return store.read("envelope_check", "status", "quarantined", schema).select(
        "file_name", "line_no", "received_at", "reason"
    )


def quarantine_reason() -> Column:
    """First failing check of a parsed envelope line, NULL when it passes."""
    return (
        F.when(F.col("line").rlike(r"^\s*$"), "empty")
        .when(~F.col("is_envelope"), "malformed")
        .when(F.col("source").isNull(), "no_source")
        .when(F.col("value").isNull(), "no_value")
        .when(F.size("value") == 0, "empty_value")
    )


def oversized_envelopes(spark: SparkSession, tables_dir: str, limit: int = OVERSIZED_RECORDS) -> DataFrame:
    """Envelopes holding more than ``limit`` records in one line."""
    env = _envelopes(spark, tables_dir).filter(F.col("is_envelope") & (F.size("value") > limit))
    return env.select(
        "file_name", "line_no", "source",
        F.size("value").alias("record_count"),
        F.octet_length("line").cast("bigint").alias("bytes"),
    )


def redelivered_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts delivered two or more times, with their first delivery.

    Lines are grouped by a SHA-256 digest and byte length of their text instead
    of the text itself, so the shuffle carries 40 bytes per line, not the line.
    """
    lines = read_lines(spark, learning.feed_path(tables_dir, "envelope_lines")).filter(F.col("line") != "")
    first = F.min(F.struct("received_at", "file_name", "line_no"))
    grouped = lines.groupBy(F.sha2("line", 256).alias("_digest"), F.octet_length("line").alias("_len")).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("deliveries"), F.max("received_at").alias("last_received")
    )
    return grouped.filter(F.col("deliveries") >= 2).select(
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        "deliveries",
        F.col("_first.received_at").alias("first_received"),
        "last_received",
    )


# ---------------------------------------------------------------- record level


def records_to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record back as one compact JSON line of string values."""
    return learning.raw_view(spark, tables_dir).select(*POSITION, F.to_json("record").alias("line"))


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical (source, record) pairs counted once, with their copies."""
    raw = learning.raw_view(spark, tables_dir)
    entries = F.array_sort(F.map_entries("record")).alias("_entries")
    grouped = raw.groupBy("source", entries).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.select("source", F.map_from_entries("_entries").alias("record"), "copies")


def unrouted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose endPoint names no block exactly, with their type tag."""
    raw = read_records(spark, learning.feed_path(tables_dir, "envelope_lines"), first_values=False)
    end_point = F.col("record").getItem("endPoint")
    names = [s.name for s in NESTED_BLOCKS]
    return raw.filter(~F.coalesce(end_point.isin(names), F.lit(False))).select(
        *POSITION, "source", end_point.alias("end_point")
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributes of routed records that their block does not keep."""
    raw = learning.raw_view(spark, tables_dir)
    end_point = F.col("record").getItem("endPoint")
    rows = raw.select(end_point.alias("block"), F.explode(F.map_entries("record")).alias("e")).filter(
        F.col("block").isin([s.name for s in NESTED_BLOCKS])
    )
    kept = None
    for s in NESTED_BLOCKS:
        cond = (F.col("block") == s.name) & F.col("e.key").isin(list(s.fields))
        kept = cond if kept is None else kept | cond
    return (
        rows.filter(~kept)
        .groupBy("block", F.col("e.key").alias("attribute_name"))
        .agg(F.count(F.lit(1)).alias("records"), F.min("e.value").alias("example"))
    )


# ---------------------------------------------------------------- block level


def attribute_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long view: one row per object and non-NULL attribute of its block."""
    rows = canonical(_snapshot_rows(spark, tables_dir), NESTED_BLOCKS).filter(F.col("object_id").isNotNull())
    ids = {s.id_field for s in NESTED_BLOCKS}
    attrs = [f for f in learning.BLOCK_FIELDS if f != "endPoint" and f not in ids]
    pairs = F.filter(
        F.array(*[F.struct(F.lit(f).alias("name"), F.col(f).alias("value")) for f in attrs]),
        lambda p: p["value"].isNotNull(),
    )
    return rows.select(
        *POSITION, F.col("object_id").alias("source_key"), F.col("block").alias("source_element"),
        F.explode(pairs).alias("p"),
    ).select(
        *POSITION, "source_key", "source_element",
        F.col("p.name").alias("attribute_name"), F.col("p.value").alias("value"),
    )


def attribute_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block field: rows, filled, distinct values and greatest length.

    Values are first counted per (block, field, value), then summarised per
    (block, field); both steps combine map-side.
    """
    rows = _snapshot_rows(spark, tables_dir)
    pairs = None
    for s in NESTED_BLOCKS:
        arr = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in s.fields])
        pairs = F.when(F.col("block") == s.name, arr) if pairs is None else pairs.when(F.col("block") == s.name, arr)
    long = rows.select("block", F.explode(pairs).alias("p")).select(
        "block", F.col("p.field").alias("field"), F.col("p.value").alias("value")
    )
    per_value = long.groupBy("block", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("block", "field").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("filled"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def orphan_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and prices whose parent key matches no parent record."""
    rows = _snapshot_rows(spark, tables_dir)
    out = None
    for child, parent in (("session", "training"), ("price", "session")):
        c_spec = next(s for s in NESTED_BLOCKS if s.name == child)
        p_spec = next(s for s in NESTED_BLOCKS if s.name == parent)
        kids = _block(rows, child).select(
            "block", *POSITION, F.col(c_spec.id_field).alias("object_id"), F.col(c_spec.parent_field).alias("parent_fk")
        )
        parents = _block(rows, parent).select(F.col(p_spec.id_field).alias("parent_fk")).filter(
            F.col("parent_fk").isNotNull()
        ).distinct()
        null_parent = kids.filter(F.col("parent_fk").isNull()).withColumn("reason", F.lit("null_parent"))
        no_parent = kids.filter(F.col("parent_fk").isNotNull()).join(parents, "parent_fk", "left_anti").withColumn(
            "reason", F.lit("no_parent")
        )
        part = null_parent.unionByName(no_parent)
        out = part if out is None else out.unionByName(part)
    return out.select("block", *POSITION, "object_id", "parent_fk", "reason")


def childless_trainings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without any session row pointing at them."""
    rows = _snapshot_rows(spark, tables_dir)
    fks = _block(rows, "session").select(F.col("trainingFk").alias("trainingObjectId")).filter(
        F.col("trainingObjectId").isNotNull()
    ).distinct()
    return _block(rows, "training").join(fks, "trainingObjectId", "left_anti").select(
        *POSITION, "trainingObjectId", "learningName"
    )


def duplicate_object_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object ids carried by several rows of a block, and their distinct versions."""
    rows = _snapshot_rows(spark, tables_dir)
    out = None
    for s in NESTED_BLOCKS:
        per_variant = (
            _block(rows, s.name)
            .filter(F.col(s.id_field).isNotNull())
            .groupBy(*s.fields)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        part = (
            per_variant.groupBy(F.col(s.id_field).alias("object_id"))
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("variants"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(s.name).alias("block"), "object_id", "rows", "variants")
        )
        out = part if out is None else out.unionByName(part)
    return out


def draft_fanout_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training id: copies, sessions, prices and the draft rows they make.

    Computed from counts instead of the draft itself: prices are counted per
    session key, attached to session rows (a join on a unique key), and summed
    per training; every step is a combinable aggregate.
    """
    rows = _snapshot_rows(spark, tables_dir)
    price_counts = (
        _block(rows, "price").filter(F.col("sessionFk").isNotNull())
        .groupBy("sessionFk").agg(F.count(F.lit(1)).alias("pc"))
    )
    sessions = _block(rows, "session").filter(F.col("trainingFk").isNotNull()).select("sessionObjectId", "trainingFk")
    with_prices = sessions.join(
        price_counts, sessions["sessionObjectId"] == price_counts["sessionFk"], "left"
    ).select("trainingFk", F.coalesce("pc", F.lit(0)).alias("pc"))
    per_training = with_prices.groupBy("trainingFk").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pc").alias("prices"),
        F.sum(F.greatest(F.col("pc"), F.lit(1))).alias("units"),
    )
    trainings = (
        _block(rows, "training").filter(F.col("trainingObjectId").isNotNull())
        .groupBy("trainingObjectId").agg(F.count(F.lit(1)).alias("training_rows"))
    )
    joined = trainings.join(
        per_training, trainings["trainingObjectId"] == per_training["trainingFk"], "left"
    )
    return joined.select(
        "trainingObjectId",
        F.col("training_rows").cast("bigint").alias("training_rows"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("prices", F.lit(0)).cast("bigint").alias("prices"),
        (F.col("training_rows") * F.coalesce("units", F.lit(1))).cast("bigint").alias("draft_rows"),
    )


def hot_join_keys(spark: SparkSession, tables_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Parent keys holding at least ``share`` of a child block's rows."""
    rows = _snapshot_rows(spark, tables_dir)
    out = None
    for child, fk in (("session", "trainingFk"), ("price", "sessionFk")):
        block = _block(rows, child)
        totals = block.groupBy("block").agg(F.count(F.lit(1)).alias("_total"))
        counts = block.filter(F.col(fk).isNotNull()).groupBy("block", F.col(fk).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        part = (
            counts.join(F.broadcast(totals), "block")
            .withColumn("share", F.col("rows") / F.col("_total"))
            .filter(F.col("share") >= share)
            .select(F.lit(f"{child}.{fk}").alias("join_column"), "key_value", "rows", "share")
        )
        out = part if out is None else out.unionByName(part)
    return out


def typed_price_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows with their amount as decimal(18,2) and a readable flag."""
    prices = _block(learning.routed_blocks(spark, tables_dir), "price")
    return prices.select(
        *POSITION, "priceObjectId", "priceAmount", "sessionFk",
        amount_value(F.col("priceAmount"), 18).alias("amount"),
        is_readable_amount(F.col("priceAmount")).alias("readable"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block and UTC day of arrival: rows, rows over a day late, max lag."""
    rows = learning.routed_blocks(spark, tables_dir).withColumn("_updated", iso_instant(F.col("updatedAt")))
    rows = rows.filter(F.col("_updated").isNotNull())
    lag_micros = F.unix_micros("received_at") - F.unix_micros("_updated")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / DAY_SECONDS).cast("int"))
    return (
        rows.select("block", day.alias("day"), lag_micros.alias("_lag"))
        .groupBy("block", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("_lag") > DAY_SECONDS * 1_000_000, 1).otherwise(0)).cast("bigint").alias("late_rows"),
            F.floor(F.max("_lag") / 1_000_000).cast("bigint").alias("max_lag_seconds"),
        )
    )


# ---------------------------------------------------------------- estimates


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct ids and foreign keys, one scan."""
    rows = learning.routed_blocks(spark, tables_dir)
    pairs = [
        ("training", "trainingObjectId"), ("session", "sessionObjectId"), ("session", "trainingFk"),
        ("price", "priceObjectId"), ("price", "sessionFk"),
    ]
    aggs = [
        F.approx_count_distinct(F.when(F.col("block") == b, F.col(f)), rsd).alias(f"{b}__{f}")
        for b, f in pairs
    ]
    wide = rows.agg(*aggs)
    long = F.explode(
        F.array(*[
            F.struct(F.lit(b).alias("block"), F.lit(f).alias("field"), F.col(f"{b}__{f}").cast("double").alias("estimate"))
            for b, f in pairs
        ])
    )
    return wide.select(long.alias("e")).select("e.*")


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of readable price amounts."""
    levels = [0.5, 0.9, 0.99]
    prices = _block(learning.routed_blocks(spark, tables_dir), "price")
    amounts = prices.select(amount_value(F.col("priceAmount"), 38).cast("double").alias("a")).filter(
        F.col("a").isNotNull()
    )
    q = amounts.agg(F.percentile_approx("a", levels, accuracy).alias("q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("level"), F.col("q").alias("value"))).alias("z")
    ).select(F.col("z.level").alias("level"), F.col("z.value").alias("value"))


def approx_top_trainings(
    spark: SparkSession, tables_dir: str, share: float = HOT_SHARE, tracked: int = 65536
) -> DataFrame:
    """Trainings owning about ``share`` or more of all session rows.

    One pass over the session block with a frequent-items sketch
    (``approx_top_k``) tracking ``tracked`` items: its counts are off by a
    small fraction of the rows at most, and keys are reported when their
    estimate reaches ``share`` of the rows.
    """
    sessions = _block(learning.routed_blocks(spark, tables_dir), "session")
    limit = int(2 / share)
    top = sessions.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(trainingFk, {limit}, {tracked})").alias("top"),
    )
    return (
        top.select("n", F.explode("top").alias("t"))
        .filter(F.col("t.item").isNotNull() & (F.col("t.count") >= F.col("n") * share))
        .select(F.col("t.item").alias("trainingFk"), F.col("t.count").cast("double").alias("estimate"))
    )


# ---------------------------------------------------------------- controls


def learning_controls() -> dict[str, Column]:
    """Named row controls of the learning draft: each is a pass condition."""
    return {
        "has_session": F.col("sessionId").isNotNull(),
        "has_price": F.col("prixCatalogueId").isNotNull(),
        "amount_readable": F.col("prixCatalogueId").isNull() | is_readable_amount(F.col("prix")),
    }


def functional_controls(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """The learning draft with failed controls.

    Accepted rows are saved as the run's draft 'learning', rejected ones with their
    failed controls beside it as 'learning_rejected'.
    """
    store = learning.open_run(spark, run_id)
    learning.write_block_snapshots(spark, tables_dir, store)
    draft = learning.learning_draft(learning.read_block_snapshots(store))
    checked = apply_controls(draft, learning_controls())
    name = F.when(F.col("accepted"), "learning").otherwise("learning_rejected")
    store.write(checked.withColumn("draft", name), "drafts", "draft", ["learning", "learning_rejected"])
    schema = learning.DRAFT_SCHEMA + ", failed array<string>, accepted boolean"
    return store.read_all("drafts", "draft", schema).drop("draft")


# ---------------------------------------------------------------- repacking


def repack_envelopes(spark: SparkSession, tables_dir: str, batch: int = OVERSIZED_RECORDS) -> DataFrame:
    """Routed records re-packed into envelopes of one block and 1 to ``batch`` records.

    The envelopes are also written as JSON lines under the run, the shape the
    feed reader takes, so a repacked feed can be read back as a feed.
    """
    raw = learning.raw_view(spark, tables_dir)
    end_point = F.col("record").getItem("endPoint")
    routed = raw.filter(end_point.isin([s.name for s in NESTED_BLOCKS])).select(
        end_point.alias("block"), "record"
    )
    packed = pack_envelopes(routed, "block", "record", batch).select(
        "source", F.lit("other").alias("autre"), "record_count", "value"
    )
    store = learning.open_run(spark)
    path = store.area_path("repacked")
    packed.select("source", "autre", "value").write.mode("errorifexists").json(path)
    schema = "source string, autre string, value array<map<string,string>>"
    back = spark.read.schema(schema).json(path)
    return back.select("source", "autre", F.size("value").alias("record_count"), "value")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables (registered under their own names) that
# state what some of the jobs above return.  DuckDB's JSON functions rewrite
# bare numbers the way Spark's do, so only jobs whose output holds no such
# value text are stated here.

_FEED_SQL = r"""
env AS (
  SELECT file_name, line_no, received_at, line,
    coalesce(json_valid(line) AND json_type(line) = 'OBJECT', false) AS is_env
  FROM envelope_lines
),
elems AS (
  SELECT file_name, line_no, received_at, source, CAST(i - 1 AS INTEGER) AS record_index, elem
  FROM (
    SELECT file_name, line_no, received_at, json_extract_string(line, '$.source') AS source,
      unnest(json_extract(line, '$.value[*]')) AS elem,
      generate_subscripts(json_extract(line, '$.value[*]'), 1) AS i
    FROM env WHERE is_env AND json_type(line, '$.value') = 'ARRAY'
  )
),
records AS (
  SELECT *, json_extract_string(elem, '$.endPoint') AS endPoint
  FROM elems WHERE json_type(elem) = 'OBJECT'
),
blocks AS (
  SELECT endPoint AS block, file_name, line_no, record_index, received_at,
    json_extract_string(elem, '$.updatedAt') AS updatedAt,
    CASE WHEN endPoint = 'training' THEN json_extract_string(elem, '$.trainingObjectId') END AS trainingObjectId,
    CASE WHEN endPoint = 'training' THEN json_extract_string(elem, '$.learningName') END AS learningName,
    CASE WHEN endPoint = 'session' THEN json_extract_string(elem, '$.sessionObjectId') END AS sessionObjectId,
    CASE WHEN endPoint = 'session' THEN json_extract_string(elem, '$.sessionName') END AS sessionName,
    CASE WHEN endPoint = 'session' THEN json_extract_string(elem, '$.trainingFk') END AS trainingFk,
    CASE WHEN endPoint = 'price' THEN json_extract_string(elem, '$.priceObjectId') END AS priceObjectId,
    CASE WHEN endPoint = 'price' THEN json_extract_string(elem, '$.sessionFk') END AS sessionFk
  FROM records WHERE endPoint IN ('training', 'session', 'price')
)"""

FEED_RECONCILIATION_SQL = f"""WITH {_FEED_SQL},
per_file_lines AS (
  SELECT file_name, count(*) AS lines, sum(CAST(is_env AS BIGINT)) AS envelopes,
    sum(CAST(NOT is_env AS BIGINT)) AS malformed
  FROM env GROUP BY file_name
),
per_file_records AS (
  SELECT file_name, count(*) AS records,
    count(*) FILTER (WHERE endPoint = 'training') AS to_training,
    count(*) FILTER (WHERE endPoint = 'session') AS to_session,
    count(*) FILTER (WHERE endPoint = 'price') AS to_price,
    count(*) FILTER (WHERE endPoint IS NULL OR endPoint NOT IN ('training', 'session', 'price')) AS unrouted
  FROM records GROUP BY file_name
)
SELECT l.file_name, l.lines, l.envelopes, l.malformed, coalesce(r.records, 0) AS records,
  coalesce(r.to_training, 0) AS to_training, coalesce(r.to_session, 0) AS to_session,
  coalesce(r.to_price, 0) AS to_price, coalesce(r.unrouted, 0) AS unrouted
FROM per_file_lines l LEFT JOIN per_file_records r USING (file_name)"""

UNROUTED_RECORDS_SQL = f"""WITH {_FEED_SQL}
SELECT file_name, line_no, record_index, source, endPoint AS end_point FROM records
WHERE endPoint IS NULL OR endPoint NOT IN ('training', 'session', 'price')"""

OVERSIZED_ENVELOPES_SQL = f"""WITH {_FEED_SQL}
SELECT file_name, line_no, json_extract_string(line, '$.source') AS source,
  CAST(json_array_length(line, '$.value') AS INTEGER) AS record_count, CAST(strlen(line) AS BIGINT) AS bytes
FROM env WHERE is_env AND json_type(line, '$.value') = 'ARRAY' AND json_array_length(line, '$.value') > 1000"""

REDELIVERED_ENVELOPES_SQL = """
SELECT first.file_name AS first_file, first.line_no AS first_line_no, deliveries,
  first.received_at AS first_received, last_received
FROM (
  SELECT arg_min({'file_name': file_name, 'line_no': line_no, 'received_at': received_at},
                 (received_at, file_name, line_no)) AS first,
    count(*) AS deliveries, max(received_at) AS last_received
  FROM envelope_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
)"""

CHILDLESS_TRAININGS_SQL = f"""WITH {_FEED_SQL}
SELECT t.file_name, t.line_no, t.record_index, t.trainingObjectId, t.learningName
FROM blocks t WHERE t.block = 'training' AND NOT EXISTS (
  SELECT 1 FROM blocks s WHERE s.block = 'session' AND s.trainingFk = t.trainingObjectId)"""

ORPHAN_CHILDREN_SQL = f"""WITH {_FEED_SQL}
SELECT block, file_name, line_no, record_index, sessionObjectId AS object_id, trainingFk AS parent_fk,
  CASE WHEN trainingFk IS NULL THEN 'null_parent' ELSE 'no_parent' END AS reason
FROM blocks s WHERE block = 'session' AND (trainingFk IS NULL OR NOT EXISTS (
  SELECT 1 FROM blocks t WHERE t.block = 'training' AND t.trainingObjectId = s.trainingFk))
UNION ALL
SELECT block, file_name, line_no, record_index, priceObjectId, sessionFk,
  CASE WHEN sessionFk IS NULL THEN 'null_parent' ELSE 'no_parent' END
FROM blocks p WHERE block = 'price' AND (sessionFk IS NULL OR NOT EXISTS (
  SELECT 1 FROM blocks s WHERE s.block = 'session' AND s.sessionObjectId = p.sessionFk))"""

DRAFT_FANOUT_STATS_SQL = f"""WITH {_FEED_SQL},
pc AS (SELECT sessionFk, count(*) AS n FROM blocks WHERE block = 'price' AND sessionFk IS NOT NULL GROUP BY sessionFk),
per_training AS (
  SELECT s.trainingFk, count(*) AS sessions, sum(coalesce(pc.n, 0)) AS prices,
    sum(greatest(coalesce(pc.n, 0), 1)) AS units
  FROM blocks s LEFT JOIN pc ON pc.sessionFk = s.sessionObjectId
  WHERE s.block = 'session' AND s.trainingFk IS NOT NULL GROUP BY s.trainingFk
),
t AS (SELECT trainingObjectId, count(*) AS training_rows FROM blocks
      WHERE block = 'training' AND trainingObjectId IS NOT NULL GROUP BY trainingObjectId)
SELECT t.trainingObjectId, t.training_rows, coalesce(p.sessions, 0) AS sessions,
  coalesce(p.prices, 0) AS prices, t.training_rows * coalesce(p.units, 1) AS draft_rows
FROM t LEFT JOIN per_training p ON p.trainingFk = t.trainingObjectId"""

HOT_JOIN_KEYS_SQL = f"""WITH {_FEED_SQL},
keyed AS (
  SELECT 'session.trainingFk' AS join_column, trainingFk AS key_value, block FROM blocks WHERE block = 'session'
  UNION ALL
  SELECT 'price.sessionFk', sessionFk, block FROM blocks WHERE block = 'price'
),
totals AS (SELECT join_column, count(*) AS total FROM keyed GROUP BY join_column)
SELECT k.join_column, k.key_value, count(*) AS rows, count(*) / any_value(t.total) AS share
FROM keyed k JOIN totals t USING (join_column)
WHERE k.key_value IS NOT NULL
GROUP BY k.join_column, k.key_value
HAVING count(*) / any_value(t.total) >= 0.01"""

LATE_ARRIVALS_SQL = f"""WITH {_FEED_SQL},
dated AS (
  SELECT block, received_at,
    CASE WHEN regexp_matches(updatedAt,
      '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$')
      THEN TRY_CAST(updatedAt AS TIMESTAMPTZ) END AS updated
  FROM blocks
)
SELECT block, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(updated) > 86400000000) AS late_rows,
  CAST(floor(max(epoch_us(received_at) - epoch_us(updated)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM dated WHERE updated IS NOT NULL
GROUP BY block, day"""
