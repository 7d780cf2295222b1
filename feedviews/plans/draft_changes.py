"""What each day's deliveries changed in the learning draft."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedviews.operators.current import version_rank
from feedviews.operators.validity import changes, left_join_spans, spans
from feedviews.plans import learning
from feedviews.plans.current_state import versioned_rows
from feedviews.sources.snapshots import stored

OBJECT = ["block", "object_id"]
SHOWN = ["name", "parent_fk", "priceAmount"]


def object_spans(versions: DataFrame) -> DataFrame:
    """The days on which each object had which values, given all versions of all objects.

    On any day an object shows the newest version received up to then, so an old version
    that arrives late changes nothing.
    """
    ranked = versions.select(*OBJECT, F.to_date("received_at").alias("day"), F.struct(version_rank().alias("rank"), *SHOWN).alias("_version"))
    daily = ranked.groupBy(*OBJECT, "day").agg(F.max("_version").alias("_version"))
    newest = F.max("_version").over(Window.partitionBy(*OBJECT).orderBy("day"))
    states = daily.withColumn("_version", newest).select(*OBJECT, "day", *(F.col(f"_version.{c}").alias(c) for c in SHOWN))
    return spans(states, OBJECT, SHOWN)


def draft_row_changes(versions: DataFrame) -> DataFrame:
    """Rows of the draft of current objects that appear or disappear, by day.

    The draft of each day is never built: trainings, sessions and prices are joined with the
    days on which they hold, and only where those begin and end does the draft change.
    """
    held = stored(object_spans(versions), "object-spans")
    span = ["valid_from", "valid_to"]

    def block(name: str, **columns: str) -> DataFrame:
        return held.filter(F.col("block") == name).select(*(F.col(c).alias(shown) for shown, c in columns.items()), *span)

    trainings = block("training", formation="name", formationId="object_id")
    sessions = block("session", sessionId="object_id", nomSession="name", _training="parent_fk")
    prices = block("price", prixCatalogueId="object_id", prix="priceAmount", _session="parent_fk")
    offered = stored(left_join_spans(sessions.filter("_training IS NOT NULL"), prices, "sessionId", "_session"), "offered-sessions")
    draft = left_join_spans(trainings, offered, "formationId", "_training")
    changed = changes(draft, learning.DRAFT_COLUMNS)
    return changed.select("day", F.when(F.col("change") > 0, "appeared").otherwise("disappeared").alias("change"), *learning.DRAFT_COLUMNS)


def draft_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft rows that appear and disappear with each day's deliveries of the nested feed."""
    store = learning.open_run(spark)
    learning.write_block_snapshots(spark, tables_dir, store)
    return draft_row_changes(versioned_rows(learning.snapshot_rows(store)))
