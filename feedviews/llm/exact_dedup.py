"""Exact duplicates of whole texts, with very frequent texts handled apart.

Texts are compared by their SHA-256.  A Misra-Gries summary names every digest that
makes up at least ``support`` of all rows, and perhaps some that do not.  Their exact
counts and winners are a table of at most ``1 / support`` rows, which is broadcast:
copies of a frequent text are settled where they are read.  All other digests are
grouped by an ordinary shuffle, in which no digest can be frequent any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.stored import documents, stored

#: A digest with at least this share of all rows is settled without a shuffle.
SUPPORT = 0.002

#: Expected result over the documents table, in DuckDB SQL.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: the copy that stays and the size of its group.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size, kept and
    text_sha256.  A null text equals an empty one.  Rows with a null doc_id count in
    group_size, and stay only if their group has no other id; rows that repeat both
    doc_id and text stay or go together.  Other columns are ignored.
    """
    digests = stored(
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests"
    )
    frequent = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))

    def winners(rows: DataFrame) -> DataFrame:
        return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    # At most 1 / support rows, whatever the size of the corpus.
    settled = stored(winners(digests.join(F.broadcast(frequent), "digest", "left_semi")), "frequent-texts")
    marked = digests.join(F.broadcast(settled), "digest", "left")
    rest = marked.filter("group_size IS NULL").select("doc_id", "digest")
    columns = ["doc_id", "keep_id", "group_size", "digest"]
    return (
        marked.filter("group_size IS NOT NULL")
        .select(columns)
        .unionByName(rest.join(winners(rest), "digest").select(columns))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in the documents table."""
    return exact_copies(documents(spark, tables_dir))
