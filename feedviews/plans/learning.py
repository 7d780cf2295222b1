"""The main pipeline: nested training feed to block snapshots to the learning draft.

    envelope lines --parse, explode--> records --route--> blocks --left-join tree--> draft

Each job takes the folder holding the input tables, writes its snapshots under a
fresh run id in the session's shared folder, and returns its result read back
from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.operators.joins import JoinNode, join_tree, left_join, prefixed
from feedviews.operators.projection import conform_positional, project_paths
from feedviews.operators.routing import BLOCK_FIELDS, NESTED_BLOCKS, route_records
from feedviews.sources.envelopes import read_records
from feedviews.sources.snapshots import RunStore, new_run_id, shared_root

POSITION = ["file_name", "line_no", "record_index"]

# Layout of a block snapshot row (``block`` is the partition column).
BLOCK_SNAPSHOT_SCHEMA = (
    "file_name string, line_no bigint, record_index int, received_at timestamp, "
    "source string, "
    + ", ".join(f"{f} string" for f in BLOCK_FIELDS)
    + ", updatedAt string, block string"
)

BUILD_BLOCKS_COLUMNS = ["block", *POSITION, *BLOCK_FIELDS]

# The learning draft: trainings, their sessions, the sessions' prices.
LEARNING_TREE = (
    JoinNode(
        "training", "trainingObjectId", "session", "trainingFk",
        children=(JoinNode("session", "sessionObjectId", "price", "sessionFk"),),
    ),
)
# Business column -> block field of the learning draft, in output order.
LEARNING_MAPPING = {
    "formation": "training.learningName",
    "formationId": "training.trainingObjectId",
    "sessionId": "session.sessionObjectId",
    "nomSession": "session.sessionName",
    "prixCatalogueId": "price.priceObjectId",
    "prix": "price.priceAmount",
}
DRAFT_COLUMNS = list(LEARNING_MAPPING)
DRAFT_SCHEMA = ", ".join(f"{c} string" for c in DRAFT_COLUMNS) + ", draft string"

# The session-rooted catalogue draft built from the same blocks.
SESSION_CATALOG_TREE = (
    JoinNode("session", "trainingFk", "training", "trainingObjectId"),
    JoinNode("session", "sessionObjectId", "price", "sessionFk"),
)


def feed_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def raw_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the nested feed with their envelope source and position."""
    return read_records(spark, feed_path(tables_dir, "envelope_lines"))


def routed_blocks(spark: SparkSession, tables_dir: str, match: str = "exact") -> DataFrame:
    """Block rows of all blocks in one wide frame, straight from the feed.

    Exact routing only looks attributes up, so records keep repeated keys
    (a lookup finds the first value); substring routing reads whole records.
    """
    records = read_records(spark, feed_path(tables_dir, "envelope_lines"), first_values=match != "exact")
    return route_records(records, NESTED_BLOCKS, match=match)


def write_block_snapshots(
    spark: SparkSession,
    tables_dir: str,
    store: RunStore,
    resume: bool = False,
    match: str = "exact",
    single_file: bool = False,
) -> None:
    """Parse the feed once and write every block's snapshot under the run."""
    routed = routed_blocks(spark, tables_dir, match)
    names = [s.name for s in NESTED_BLOCKS]
    store.write(routed, "blocks", "block", names, resume=resume, single_file=single_file)


def read_block_snapshots(store: RunStore) -> dict[str, DataFrame]:
    """Each block read back from its snapshot, with only its own fields."""
    out = {}
    for spec in NESTED_BLOCKS:
        df = store.read("blocks", "block", spec.name, BLOCK_SNAPSHOT_SCHEMA)
        out[spec.name] = df.select(
            "block", *POSITION, "received_at", "source", *spec.fields, "updatedAt"
        )
    return out


def snapshot_rows(store: RunStore) -> DataFrame:
    """All block rows of a run, from the snapshots, in the wide layout."""
    return store.read_all("blocks", "block", BLOCK_SNAPSHOT_SCHEMA)


def _shown(blocks: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The blocks without their delivery columns: joins hash a row's values to spread hot
    keys, so columns that no draft shows would otherwise be read for nothing."""
    unused = ["block", "endPoint", *POSITION, "received_at", "source", "updatedAt"]
    return {name: rows.drop(*unused) for name, rows in blocks.items()}


def learning_draft(blocks: dict[str, DataFrame]) -> DataFrame:
    """Trainings left-joined to sessions, then to prices, under business names."""
    return project_paths(join_tree(_shown(blocks), "training", LEARNING_TREE), LEARNING_MAPPING)


def session_catalog_draft(blocks: dict[str, DataFrame]) -> DataFrame:
    """Sessions left-joined to their training, then to their prices."""
    return project_paths(join_tree(_shown(blocks), "session", SESSION_CATALOG_TREE), LEARNING_MAPPING)


def both_drafts(blocks: dict[str, DataFrame]) -> DataFrame:
    """The learning and the session catalogue draft, tagged by ``draft``, from one read of the blocks.

    Trainings and sessions with their prices meet in one full outer join.  Its rows with
    a training make up the learning draft, those with a session the catalogue.
    """
    shown = {name: rows.withColumn("present", F.lit(True)) for name, rows in _shown(blocks).items()}
    prices = (JoinNode("session", "sessionObjectId", "price", "sessionFk"),)
    sessions = join_tree({"session": shown["session"], "price": shown["price"]}, "session", prices)
    joined = left_join(
        prefixed(shown["training"], "training"), sessions,
        "training__trainingObjectId", "session__trainingFk", keep_right=True,
    )
    shown_in = F.array(
        F.when(F.col("training__present"), "learning"), F.when(F.col("session__present"), "session_catalog")
    )
    tagged = joined.withColumn("draft__name", F.explode(F.array_compact(shown_in)))
    return project_paths(tagged, {**LEARNING_MAPPING, "draft": "draft.name"})


def write_draft(store: RunStore, draft: DataFrame, name: str) -> DataFrame:
    """Write one draft under the run and return it read back."""
    store.write(draft.withColumn("draft", F.lit(name)), "drafts", "draft", [name])
    return store.read("drafts", "draft", name, DRAFT_SCHEMA).drop("draft")


def open_run(spark: SparkSession, run_id: str | None = None) -> RunStore:
    return RunStore(spark, shared_root(spark) + "/runs", run_id or new_run_id())


# ---------------------------------------------------------------- jobs


def feed_to_raw_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed record: position, envelope source, attribute map."""
    return raw_view(spark, tables_dir).select(*POSITION, "source", "record")


def build_blocks(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Route records into the training, session and price blocks.

    The feed is parsed once; one partitioned write produces every block's
    snapshot under the run id, and the rows returned are read back from it.
    """
    store = open_run(spark, run_id)
    write_block_snapshots(spark, tables_dir, store)
    return snapshot_rows(store).select(*BUILD_BLOCKS_COLUMNS)


def resume_block_build(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Finish a block build under ``run_id``, skipping blocks already complete."""
    store = open_run(spark, run_id)
    write_block_snapshots(spark, tables_dir, store, resume=True)
    return snapshot_rows(store).select(*BUILD_BLOCKS_COLUMNS)


def feed_to_drafts(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """The learning draft of the nested feed, saved under the run id."""
    store = open_run(spark, run_id)
    write_block_snapshots(spark, tables_dir, store)
    return write_draft(store, learning_draft(read_block_snapshots(store)), "learning")


def feed_to_drafts_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy draft: substring routing and positional column labels.

    Kept to compare old and new outputs during migration.  Records enter every
    block whose name occurs in their text; the joined table's first six columns
    are labelled, by position, with the legacy names.
    """
    store = open_run(spark)
    write_block_snapshots(spark, tables_dir, store, match="contains")
    joined = join_tree(read_block_snapshots(store), "training", LEARNING_TREE)
    first_six = joined.select(
        "training__endPoint", "training__trainingObjectId", "training__learningName",
        "session__endPoint", "session__sessionObjectId", "session__sessionName",
    )
    legacy_names = [
        "learningName", "sessionName", "priceObjectId",
        "priceAmount", "sessionObjectId", "trainingObjectId",
    ]
    return conform_positional(first_six, legacy_names)


def join_drafts_multi(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Two drafts from one block snapshot: 'learning' and 'session_catalog'."""
    store = open_run(spark, run_id)
    write_block_snapshots(spark, tables_dir, store)
    store.write(both_drafts(read_block_snapshots(store)), "drafts", "draft", ["learning", "session_catalog"])
    return store.read_all("drafts", "draft", DRAFT_SCHEMA).select("draft", *DRAFT_COLUMNS)


def session_catalog(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """The session-rooted catalogue draft alone, saved under the run id.

    Every session with its training (NULLs when the training is unknown) and
    its prices: the view of sessions on offer, orphans included.
    """
    store = open_run(spark, run_id)
    write_block_snapshots(spark, tables_dir, store)
    return write_draft(store, session_catalog_draft(read_block_snapshots(store)), "session_catalog")
