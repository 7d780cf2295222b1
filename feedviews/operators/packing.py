"""Pack records into bounded envelopes: the inverse of exploding a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_IN_PARTITION_BITS = 33


def pack_envelopes(records: DataFrame, source_col: str, record_col: str, batch: int = 1000) -> DataFrame:
    """One row per envelope: source, record_count and value (1 to ``batch`` records).

    Records of one source are made contiguous inside each input partition, then
    cut into runs of at most ``batch`` consecutive rows; a run is one envelope.
    Only the records move in the shuffle, and no envelope, however popular its
    source, gathers more than ``batch`` records, so no line is oversized.
    """
    if batch < 1:
        raise ValueError("batch must be at least 1")
    ordered = records.select(F.col(source_col).alias("_source"), F.col(record_col).alias("_record")).sortWithinPartitions(
        "_source"
    )
    row_id = F.monotonically_increasing_id()
    keyed = ordered.withColumn("_part", F.shiftright(row_id, ROW_IN_PARTITION_BITS)).withColumn(
        "_run", F.floor((row_id % F.lit(1 << ROW_IN_PARTITION_BITS)) / batch)
    )
    packed = keyed.groupBy("_source", "_part", "_run").agg(F.collect_list("_record").alias("value"))
    return packed.select(
        F.col("_source").alias("source"),
        F.size("value").alias("record_count"),
        "value",
    )
