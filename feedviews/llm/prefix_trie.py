"""The trie of conversation openings: which turns many conversations begin with, and what sharing them saves.

A node is a distinct sequence of first turns.  Turns are digested where they lie, so texts
are not shuffled; a conversation's digests are chained in order and name its nodes.
The trie is then worked on in shards of numbers.  With n conversations, nodes that more
than sqrt(n) of them pass through form the top, at most sqrt(n) at each depth; every other
node belongs to the subtree that hangs from the top above it, which at most sqrt(n)
conversations pass through, and subtrees are dealt over sqrt(n) shards.  A shard gives its
nodes slots by a minimal perfect hash, scatters their counts into flat arrays and adds them
up through an array of parent slots, deepest first.  The top is one more shard, which
starts from the totals of the subtrees below it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedviews.llm.bpe import PerfectHash
from feedviews.llm.stored import stored
from feedviews.llm.words import mix

#: The digest of the node without turns.
ROOT = bytes(16)
_NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_chars long"
_TOTALS = "n_children long, n_leaves long, saved_tokens long"
#: Conversation ids are gathered in runs of 2^10 ids before they are digested.
_RUN_BITS = 10


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order of conversation and place to the nodes they lead to."""
    last, node, depth = None, ROOT, 0
    for batch in batches:
        nodes, parents, depths = [], [], []
        for conv, turn in zip(batch.column("conv_id").to_pylist(), batch.column("turn_digest").to_pylist()):
            if conv != last:
                last, node, depth = conv, ROOT, 0
            parents.append(node)
            node, depth = hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
            nodes.append(node)
            depths.append(depth)
        columns = [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), pa.array(depths, pa.int64())]
        yield pa.record_batch([*columns, batch.column("conv_id"), batch.column("n_chars")], ["node", "parent", "depth", "conv_id", "n_chars"])


class NodeTable:
    """Slots from 0 for a set of distinct 16-byte digests."""

    def __init__(self, nodes: np.ndarray):
        self.seed = 0
        while len(np.unique(self._keys(nodes))) < len(nodes):  # two digests share a key: take other keys
            self.seed += 1
            if self.seed > 8:
                raise ValueError("a digest occurs twice")
        self.hash = PerfectHash(self._keys(nodes))
        self.slot = self.hash(self._keys(nodes))
        self.nodes = np.empty_like(nodes)
        self.nodes[self.slot] = nodes

    def _keys(self, nodes: np.ndarray) -> np.ndarray:
        return mix(nodes[:, 0] + mix(nodes[:, 1] + np.uint64(self.seed)))

    def find(self, nodes: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for one that is not in the table."""
        slot = self.hash(self._keys(nodes))
        return np.where((slot >= 0) & (self.nodes[slot] == nodes).all(axis=1), slot, -1)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """16-byte digests as two numbers each; null counts as no node."""
    return np.frombuffer(b"".join(x or b"\xff" * 16 for x in column.to_pylist()), np.uint64).reshape(-1, 2)


def _add_up(shard: pa.Table) -> pa.Table:
    """Add the totals of each node's subtree to those that the node starts with, and name its parent's conversation."""
    table = NodeTable(_digests(shard.column("node")))

    def scattered(values: np.ndarray) -> np.ndarray:
        out = np.empty_like(values)
        out[table.slot] = values
        return out

    parent = scattered(table.find(_digests(shard.column("parent"))))
    names = ("depth", "conv_id", "n_convs", "n_chars", "n_children", "n_leaves", "saved_tokens")
    depth, conv, convs, chars, children, leaves, saved = (scattered(shard.column(c).to_numpy()) for c in names)
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (convs - 1) * chars
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pa.array(conv[parent], mask=parent < 0)
    out = shard.select(["node", "parent", "depth", "conv_id", "n_convs"])
    columns = {"n_children": children, "n_leaves": leaves, "saved_tokens": saved}
    for name, values in columns.items():
        out = out.append_column(name, pa.array(values[table.slot]))
    return out.append_column("parent_conv_id", above.take(pa.array(table.slot)))


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of joined ids, in order of node and run, to one SHA-256 for each node."""
    last, state = None, None
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node != last:
                if state:
                    nodes.append(last)
                    digests.append(state.hexdigest())
                last, state = node, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if state:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def _ends(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """For each node at which conversations end, a digest of their ids: node, ends_sha256."""
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = members.join(last, "conv_id", "left").withColumn("node", F.coalesce("node", F.lit(ROOT)))
    run = F.shiftright("conv_id", _RUN_BITS).alias("run")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    runs = ends.groupBy("node", run).agg(F.array_join(ids, ",").alias("ids"))
    return runs.repartition("node").sortWithinPartitions("node", "run").mapInArrow(_digest_runs, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns (conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first; turns of equal number by a digest of their
    content, so repeated rows are turns of their own.  A null role or text counts as empty.
    ``conversations (conv_id)`` may name further conversations, which have no turn.  Rows
    without a conv_id are left out; without any conversation there is no node.

    Returns, for each node:

    * conv_id and depth: the smallest id of its members, the conversations that begin with
      it, and its number of turns; together they identify it.
    * parent_conv_id: the conv_id of the node one turn shorter.
    * n_convs, n_children, n_leaves: its members, the nodes one turn longer, and the nodes
      of its subtree (itself included) that have no longer ones.
    * saved_tokens: characters that need not be read again if each node's last text is
      read once for all members, summed over the subtree.
    * ends_sha256: SHA-256 of the ids, ascending and joined by commas, of the members that
      have no further turn.

    A task holds some numbers for each turn of a conversation, but never its text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.substring(said, 1, 32)).alias("turn_digest"), F.length(text).cast("long").alias("n_chars")
    )
    # Dealt by a hash of the id: a union of tables that are each dealt by the id itself is not dealt
    # again by it, although the optimizer may deal its parts differently at run time.
    rows = rows.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_digest")
    prefixes = rows.select("conv_id", "turn_digest", "n_chars").mapInArrow(_chain, "node binary, parent binary, depth long, conv_id long, n_chars long")
    prefixes = stored(prefixes, "prefixes")
    members = prefixes.filter("depth = 1").select("conv_id")
    if conversations is not None:
        members = members.union(conversations.select(F.col("conv_id").cast("long")).dropna()).distinct()
    members = stored(members, "conversations")

    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_chars"]
    counts = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = members.agg(*counts).filter("n_convs > 0")
    root = root.withColumns({"node": F.lit(ROOT), "parent": F.lit(None).cast("binary"), "depth": F.lit(0).cast("long"), "n_chars": F.lit(0).cast("long")})
    nodes = prefixes.groupBy("node", "parent", "depth").agg(*counts, F.max("n_chars").alias("n_chars"))
    nodes = stored(nodes.select(columns).union(root.select(columns)), "nodes")

    share = math.isqrt(members.count()) + 1
    is_top = (F.col("depth") == 0) | (F.col("n_convs") > share)
    top = stored(nodes.filter(is_top), "top-nodes")
    names = top.select(F.col("node").alias("_top"), F.col("conv_id").alias("_top_conv"))
    # A conversation leaves the top once, at the head of the subtree that holds its further nodes.
    left = prefixes.join(names, F.col("parent") == F.col("_top"), "left_semi").join(names, F.col("node") == F.col("_top"), "left_anti")
    heads = left.select("conv_id", F.pmod(F.xxhash64("node"), F.lit(share)).alias("shard"))
    start = {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long"), "saved_tokens": F.lit(0).cast("long")}
    schema = f"node binary, parent binary, depth long, conv_id long, n_convs long, {_TOTALS}, parent_conv_id long"
    below = nodes.filter(~is_top).withColumns(start).join(heads, "conv_id").select(*columns, *start, "shard")
    below = stored(below.groupBy("shard").applyInArrow(_add_up, schema), "subtrees")

    hung = below.filter("parent_conv_id IS NULL").groupBy(F.col("parent").alias("node"))
    hung = hung.agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = top.join(hung, "node", "left").fillna(0, list(start)).select(*columns, *start, F.lit(0).alias("shard"))
    above = above.groupBy("shard").applyInArrow(_add_up, schema)
    below = below.join(names, F.col("parent") == F.col("_top"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_top_conv"))

    none = F.lit(hashlib.sha256().hexdigest())
    every = below.select(above.columns).union(above).join(_ends(prefixes, members), "node", "left")
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
