"""Pack tokenised documents into training sequences of fixed length with little padding.

Documents longer than a sequence are cut; full pieces fill a sequence alone.  The
remaining pieces are placed by a cutting-stock plan over the histogram of their lengths
(see ``cutting_stock``): pieces are ranked within their length class, and the plan maps
ranks to sequences.  Only the histogram and the plan pass through the driver process;
both are bounded by the sequence length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from feedviews.llm.cutting_stock import plan
from feedviews.llm.pretokens import PretokenIds
from feedviews.llm.stored import documents, stored
from feedviews.llm.words import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 1024
#: Lengths are planned in steps of so many tokens; a piece may waste up to one step less one.
STEP = 8
#: Pre-tokens whose encodings, which are far larger than their ids, a task holds at a time.
ENCODED_AT_ONCE = 4096
#: The id that ends each document.
END = 0


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs (doc_id, text)`` and cut each document, with its end id, into pieces of at most ``capacity``.

    ``tokenizer`` is the text of a tokenizer file.  Returns doc_id, start, length,
    ids_crc32 and doc_tokens, and the ids themselves if ``keep_ids``.  A null or empty
    text is one piece that holds the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        model = Tokenizer.from_str(shared.value)

        def ids_of(pieces: list[str]) -> Iterator[list[int]]:
            for at in range(0, len(pieces), ENCODED_AT_ONCE):
                yield from (x.ids for x in model.encode_batch(pieces[at : at + ENCODED_AT_ONCE], add_special_tokens=False))

        encode = PretokenIds(ids_of)
        for batch in (part for whole in batches for part in slices(whole)):
            ids, begins = encode(batch.column("text"))
            ids = np.insert(ids, begins[1:], END).astype("<u4")
            begins = begins + np.arange(len(begins))
            tokens = np.diff(begins)
            count = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(tokens)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(capacity, tokens[doc] - start)
            at = (begins[doc] + start).tolist()
            raw = memoryview(ids).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at, length.tolist())]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
                "doc_tokens": pa.array(tokens[doc], pa.int64()),
            }
            if keep_ids:  # pieces follow one another without gaps
                columns["ids"] = pa.ListArray.from_arrays(pa.array([*at, len(ids)], pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch(list(columns.values()), list(columns))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, step: int = STEP) -> DataFrame:
    """Add sequence_id and offset to ``pieces (doc_id, start, length, ids_crc32, ...)``.

    Every row gets a place, also one that repeats another; the pieces of a sequence lie
    side by side from offset 0.  ``capacity`` must be a multiple of ``step``.
    """
    if capacity % step:
        raise ValueError("the capacity must be a multiple of the step")
    size = F.ceil(F.col("length") / step).cast("long")
    # The stored part number keeps ranks the same when a task runs again.
    pieces = stored(pieces.withColumns({"_size": size, "_part": F.spark_partition_id(), "_piece": F.monotonically_increasing_id()}), "pieces")
    counts = stored(pieces.groupBy("_size", "_part").agg(F.count(F.lit(1)).alias("_count")), "piece-counts")
    histogram = sorted((r["_size"], r["n"]) for r in counts.groupBy("_size").agg(F.sum("_count").alias("n")).collect())
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    slots = pieces.sparkSession.sparkContext.broadcast(plan(sizes, demand, capacity // step))

    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_size", "_part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_first"))
    order = ["doc_id", "start", "ids_crc32"]
    within = Window.partitionBy("_size", "_part").orderBy(*order)
    # Pieces are placed without their further columns, so token ids are dealt out once, at the end.
    ranked = pieces.select("_piece", "_size", "_part", "length", *order).withColumn("_rank", F.row_number().over(within) - 1)
    ranked = ranked.join(first, ["_size", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_first")).drop("_part", "_first")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence = slots.value.sequences(batch.column("_size").to_numpy(), batch.column("_rank").to_numpy())
            yield batch.append_column("sequence_id", pa.array(sequence, pa.int64()))

    schema = StructType([*ranked.schema, StructField("sequence_id", LongType())])
    beside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranked.mapInArrow(place, schema).withColumn("offset", F.sum("length").over(beside) - F.col("length"))
    return pieces.drop("_size", "_part").join(placed.select("_piece", "sequence_id", "offset"), "_piece").drop("_piece")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Tokenise and pack ``docs (doc_id, text)``; see ``token_pieces`` and ``pack``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return pack(token_pieces(docs, file.read(), capacity, keep_ids), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of the documents table in sequences of 1,024 tokens."""
    return pack_documents(documents(spark, tables_dir), keep_ids=False)
