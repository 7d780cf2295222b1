"""Near-duplicate documents: MinHash candidates, pruned in sequence, confirmed on full sets.

A document is the set of its distinct runs of five lower-cased words; two are linked if
their Jaccard similarity reaches the threshold.

* Equal sets form one class and go on as one document.
* MinHash signatures are cut into bands; documents that share a band are candidates.
* Large groups of copies are not written out pair by pair: each document is first compared
  with a few pivots of its bands.  Documents of one band that this leaves in different
  components then meet in blocks of bounded size, which return only the links that join
  components.  Members of a band's largest component go only to where the others are.
* Whichever way two documents meet, their signatures are compared batch by batch.  After each
  batch the pair is dropped if the posterior probability that it reaches the threshold is
  below ``MISS``.
* Survivors are compared on their full sets, which are sent only to blocks where a
  document has a survivor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.components import components
from feedviews.llm.stored import documents, stored
from feedviews.llm.words import mix, slices, words

SHINGLE = 5
#: Least similarity of linked documents, in percent.
PERCENT = 75
#: At 75 % similarity two documents share none of the bands once in 3,000 times.
BANDS, ROWS = 56, 7
#: One bit of each min-hash is kept for comparing; a batch is 64 of them.
BATCHES = BANDS * ROWS // 64
#: The posterior probability of similarity below which a pair is dropped.
#: Of pairs at the threshold this drops fewer than the bands miss.
MISS = 1e-5
#: Pivots that each document is compared with before pairs are looked at.
PIVOTS = 3
#: Documents of one band are compared in blocks of about this many.
BLOCK = 512

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, joined, and where each text's begin, and the end."""
    found = words(column, lower=True)
    hashes, text = found.ngrams(SHINGLE)
    count = np.diff(found.first)
    for size in range(1, SHINGLE):  # a text of fewer words is one shingle
        short = np.flatnonzero(count == size)
        if len(short):
            total = np.full(len(short), size, np.uint64)
            for i in range(size):
                total = mix(total * np.uint64(5) + found.hash[found.first[short] + i])
            hashes, text = np.concatenate([hashes, total]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(found) + 1))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to the size and digest of their sets, their bands and their comparison bits."""
    for batch in (part for whole in batches for part in slices(whole)):
        hashes, first = shingle_sets(batch.column("text"))
        size = np.diff(first)
        full = np.flatnonzero(size)
        bands = np.zeros((len(size), BANDS), np.uint64)
        bits = np.zeros((len(size), BATCHES * 64), np.uint8)
        if len(full):
            for i, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(hashes * factor, first[full])
                band = i // ROWS
                bands[full, band] = mix(bands[full, band] * np.uint64(3) + least + np.uint64(band))
                if i < BATCHES * 64:
                    bits[full, i] = (least >> np.uint64(7)) & np.uint64(1)
        raw = hashes.tobytes()
        digests = [hashlib.blake2b(raw[8 * a : 8 * b], digest_size=16).digest() if b > a else None for a, b in zip(first.tolist(), first[1:].tolist())]
        packed = np.packbits(bits, axis=1).view(np.int64)
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.view(np.int64).ravel())) for x in (bands, packed)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(digests, pa.binary()), *lists], ["doc_id", "n_shingles", "digest", "bands", "bits"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        hashes, first = shingle_sets(batch.column("text"))
        raw = hashes.tobytes()
        sets = [raw[8 * a : 8 * b] for a, b in zip(first.tolist(), first[1:].tolist())]
        yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets of sorted distinct hashes reach the threshold."""
    if 100 * min(len(x), len(y)) < PERCENT * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= PERCENT * (len(x) + len(y) - both)


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        sets = ([np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(c)] for c in ("set_a", "set_b"))
        keep = [similar(x, y) for x, y in zip(*sets)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


@lru_cache
def fewest_matches(batches: int = BATCHES, percent: int = PERCENT, miss: float = MISS) -> list[int]:
    """For each number of batches compared, the fewest equal bits with which a pair goes on.

    Bits of two min-hashes are equal with probability (1 + similarity) / 2; before any
    comparison every similarity is taken as equally likely.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    equal = np.log((1 + similarity) / 2), np.log((1 - similarity) / 2)
    bounds = []
    for compared in range(64, 64 * batches + 1, 64):
        for matches in range(compared + 1):
            log = matches * equal[0] + (compared - matches) * equal[1]
            weight = np.exp(log - log.max())
            if weight[similarity >= percent / 100].sum() >= miss * weight.sum():
                bounds.append(matches)
                break
    return bounds


def _may_be_similar(x: Column, y: Column) -> Column:
    """Whether two signatures get through all batches; as ``_later_candidates``, for pairs in a table."""
    different, stays = F.lit(0), F.lit(True)
    for batch, fewest in enumerate(fewest_matches()):
        different = different + F.bit_count(x[batch].bitwiseXOR(y[batch]))
        stays = stays & (different <= 64 * (batch + 1) - fewest)
    return stays


def _later_candidates(block: pa.Table, component: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the later rows of other components that its signature lets pass, the likeliest first.

    A block holds one part of a band, or two parts whose inner pairs meet in the parts' own
    blocks.  ``component`` may change between steps.
    """
    part = block.column("part").to_numpy()
    across = block.column("x")[0] != block.column("y")[0]
    bits = block.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(part), BATCHES)
    most = 64 * np.arange(1, BATCHES + 1) - fewest_matches()
    for i in range(len(part) - 1):
        left = i + 1 + np.flatnonzero((component[i + 1 :] != component[i]) & ((part[i + 1 :] != part[i]) | (not across)))
        different = np.zeros(len(left), np.int64)
        for batch in range(BATCHES):
            different += np.bitwise_count(bits[i, batch] ^ bits[left, batch])
            stay = different <= most[batch]
            left, different = left[stay], different[stay]
        if len(left):
            yield i, left[np.argsort(different, kind="stable")]


def _with_candidates(block: pa.Table) -> pa.Table:
    """The documents of a block that have a candidate there; only their sets need to travel."""
    keep = np.zeros(block.num_rows, bool)
    for i, left in _later_candidates(block, block.column("component").to_numpy()):
        keep[i] = keep[left] = True
    return block.filter(pa.array(keep))


def _join_components(block: pa.Table) -> pa.Table:
    """The links that join components among the documents of one block."""
    ids, component = block.column("a").to_numpy(), block.column("component").to_numpy().copy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
    links = []
    for i, left in _later_candidates(block, component):
        for j in left.tolist():
            if component[i] != component[j] and similar(sets[i], sets[j]):
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents whose doc_id is in ``ids``."""
    return stored(docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"), "shingle-sets")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents that are similar on their full ``sets (doc_id, shingles)``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a long, b long"), "confirmed-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id linked with the document, directly or through
    others; only that document is kept.  Texts without words, null ones included, and rows
    without an id are linked with nothing.  Rows that repeat a doc_id are one document,
    linked if any of their texts is.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>"
    signed = stored(docs.mapInArrow(_signatures, schema), "signatures")
    known = signed.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    heads = known.join(classes.select(F.col("class_id").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])

    shared = heads.select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    # Each band orders the ids in a way of its own, so a group of copies has many pivots.
    turn = F.min(F.col("a").bitwiseXOR(F.col("band")))
    pivots = shared.groupBy("band").agg(turn.bitwiseXOR(F.col("band")).alias("pivot"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stored(shared.join(pivots.drop("size"), "band"), "band-members")
    met = members.filter("a != pivot").groupBy("a", "pivot").agg(F.count(F.lit(1)).alias("bands"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("bands", "pivot")), asc=False), 1, PIVOTS)  # at most one for each band
    bits = heads.select(F.col("doc_id").alias("a"), "bits")
    first = met.groupBy("a").agg(best.alias("best")).join(bits, "a").select("a", "bits", F.explode("best.pivot").alias("b"))
    first = first.join(bits.withColumnsRenamed({"a": "b", "bits": "_bits"}), "b").filter(_may_be_similar(F.col("bits"), F.col("_bits")))
    first = stored(first.select("a", "b"), "pivot-pairs")
    # Texts travel once: every later comparison is among these members.
    sets = _sets_of(docs, members.select(F.col("a").alias("doc_id")).distinct())
    links = _linked(first, sets)

    groups = components(links)
    placed = members.select("band", "a").join(groups, F.col("a") == groups["node"], "left").select("band", "a", F.coalesce("component", "a").alias("component"))
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    open_ = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("_groups")).filter("_groups > 1")
    small = F.col("size") <= BLOCK

    def parts(size: Column) -> Column:
        return F.ceil(size / BLOCK).cast("int")

    open_ = open_.select(
        "band",
        F.when(~small, F.col("top.component")).alias("top"),  # its members need not meet each other
        F.when(small, 1).otherwise(parts(F.col("size") - F.col("top.n"))).alias("outer"),
        F.when(small, 0).otherwise(parts(F.col("top.n"))).alias("inner"),
    )
    # Outer parts meet themselves and every other part once, the parts of the largest component only outer ones.
    on_top = F.col("component").eqNullSafe(F.col("top"))
    turn = F.xxhash64("a")
    part = F.when(on_top, F.col("outer") + F.pmod(turn, F.greatest("inner", F.lit(1)))).otherwise(F.pmod(turn, "outer")).cast("int")
    partners = F.when(on_top, F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    meet = placed.join(open_, "band").join(bits, "a").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
    meet = meet.select("band", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "a", "part", "component", "bits")
    block = ["band", "x", "y"]
    near = stored(meet.groupBy(*block).applyInArrow(_with_candidates, meet.schema), "open-members")
    found = near.join(sets.withColumnRenamed("doc_id", "a"), "a").groupBy(*block).applyInArrow(_join_components, "a long, b long")
    groups = components(links.union(found))

    labels = classes.join(groups, classes["class_id"] == groups["node"], "left").select("digest", F.coalesce("component", "class_id").alias("_component"))
    own = signed.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return own.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in the documents table."""
    return near_duplicates(documents(spark, tables_dir))
