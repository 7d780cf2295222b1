"""From raw documents to packed training sequences.

Each stage is a job of its own: it takes the documents that the stage before left, and
its result is written before the next one starts, so a lost executor or a stopped run
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.line_dedup import delete_repeated_lines
from feedviews.llm.near_dedup import near_duplicates
from feedviews.llm.packing import pack_documents
from feedviews.llm.quality_classifier import THRESHOLD, fit_quality, quality_labels, score_quality
from feedviews.llm.secret_scan import blank_secrets
from feedviews.llm.stored import documents, stored


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = fit_quality(docs, quality_labels(spark, sf_dir))
    return score_quality(docs, weights).filter(F.col("quality_score") >= THRESHOLD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents of which nothing is left."""
    left = delete_repeated_lines(docs)
    emptied = (F.size("deleted_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _measured(left.filter(~F.coalesce(emptied, F.lit(False))).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials; every document stays."""
    return _measured(blank_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give every piece, with its token ids, a place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table of ``sf_dir`` through all stages; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
