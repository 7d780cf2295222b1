"""Reject documents whose text statistics are far from those of their language and source.

Two plain rules come first (too few words, too much repetition).  The others are judged
together: for each language and source the centre and covariance of the transformed
statistics are estimated by minimum covariance determinant, that is from the three
quarters of the documents that lie closest together, so junk does not move them.
A document is rejected if its Mahalanobis distance is too large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.stored import documents, stored
from feedviews.llm.words import SPACED, mix, slices, spans_hash, words

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
#: Most words, in percent, that may lie in runs of ``RUN`` words that occur again.
MAX_REPEATED = 30
RUN = 8
#: The share of a group's documents that the estimates rest on.
CORE = 0.75
#: Groups with fewer documents are judged together; if all of these are fewer, by the estimate
#: over all documents.
MIN_GROUP = 200
#: Rounds of choosing the closest documents and estimating anew.
STEPS = 4
#: Largest squared distance kept, on a scale on which normal data has a median of 3.36.
MAX_DISTANCE = 200.0
#: Added to every variance, so a statistic that hardly varies cannot reject for a trifle.
LEAST_VARIANCE = 0.03**2

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: Repetition has a rule of its own and is not judged again.
TRAITS = ("_length", "_symbols", "_capitals", "_marks")


def count_column(column: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text; a null text counts as empty."""
    found = words(column)
    data, texts, text_of = found.data, found.texts, found.text_of

    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(chosen)])[texts])

    breaks = np.flatnonzero(data == ord("\n"))
    begins = np.unique(np.concatenate([texts[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begins)], texts[np.searchsorted(texts, begins, side="right")]) if len(begins) else begins
    worded = np.searchsorted(found.start, ends) > np.searchsorted(found.start, begins)
    begins, ends = begins[worded], ends[worded]
    line_text = np.searchsorted(texts, begins, side="right") - 1
    _, first = np.unique(mix(spans_hash(data, begins, ends) ^ mix(line_text.astype(np.uint64))), return_index=True)
    again = np.ones(len(begins), bool)
    again[first] = False

    runs, at = found.windows(RUN)
    _, same, count = np.unique(mix(runs ^ mix(text_of[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    at = at[count[same] > 1]
    edges = np.bincount(at, minlength=len(found.hash) + RUN) - np.bincount(at + RUN, minlength=len(found.hash) + RUN)
    repeated = np.cumsum(edges)[: len(found.hash)] > 0
    table = np.zeros(256, bool)
    table[list(SYMBOLS)] = True
    capital, mark = np.zeros(256, bool), np.zeros(256, bool)
    capital[ord("A") : ord("Z") + 1] = True
    mark[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
    return [
        np.diff(found.first),
        per_text(SPACED[data] & ((data & 0xC0) != 0x80)),
        per_text(table[data]),
        np.bincount(line_text[again], minlength=len(found)),
        np.bincount(text_of[repeated], minlength=len(found)),
        per_text(capital[data]),
        per_text(mark[data]),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, lang, source)`` with the text replaced by its counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            counts = [pa.array(c, pa.int64()) for c in count_column(batch.column("text"))]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "lang", "source")), *counts], ["doc_id", "lang", "source", *COUNTS])

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text", "lang", "source").mapInArrow(run, schema)


def _traits() -> dict[str, Column]:
    """Four statistics on scales on which ordinary texts vary alike; short texts are drawn to common values."""

    def share(part: str, whole: str) -> Column:
        return F.sqrt((F.col(part) + 0.5) / (F.col(whole) + 50))

    return {
        "_length": F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)),
        "_symbols": share("n_symbols", "word_chars"),
        "_capitals": share("n_capitals", "word_chars"),
        "_marks": share("n_marks", "word_chars"),
    }


def _distance() -> Column:
    """The squared Mahalanobis distance of a row from ``_centre`` under ``_precision``."""
    away = [F.col(t) - F.col("_centre")[i] for i, t in enumerate(TRAITS)]
    size = len(TRAITS)
    terms = [away[i] * away[j] * F.col("_precision")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def _invert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means and mean products of each group to its centre and inverse covariance."""
    size = len(TRAITS)
    for batch in batches:
        centres, products = (np.array(batch.column(c).to_pylist(), float) for c in ("_centre", "_products"))
        precision = [
            np.linalg.inv(p.reshape(size, size) - np.outer(m, m) + LEAST_VARIANCE * np.eye(size)).ravel().tolist()
            for m, p in zip(centres, products)
        ]
        yield pa.record_batch([batch.column("_group"), batch.column("_centre"), pa.array(precision, pa.list_(pa.float64()))], ["_group", "_centre", "_precision"])


def judge(counts: DataFrame) -> DataFrame:
    """Add base_failed, distance and kept to rows of ``text_counts``.

    ``distance`` is null where a plain rule failed.
    Null languages and sources form groups like any other value.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counts = stored(counts.withColumn("base_failed", failed).withColumns(_traits()), "text-counts")
    group = F.to_json(F.struct("lang", "source"))
    sizes = counts.filter("NOT base_failed").groupBy(group.alias("_own")).agg(F.count(F.lit(1)).alias("_size"))
    large = sizes.filter(F.col("_size") >= MIN_GROUP).select("_own", F.col("_own").alias("_group"))
    rows = counts.withColumn("_own", group).join(large, "_own", "left").withColumn("_group", F.coalesce("_group", F.lit("others")))
    rows = stored(rows.drop("_own"), "grouped-counts")
    judged = rows.filter("NOT base_failed").select("_group", *TRAITS)
    if 0 < judged.filter("_group = 'others'").count() < MIN_GROUP:  # too few to estimate from
        judged = judged.filter("_group != 'others'").union(judged.withColumn("_group", F.lit("others")))

    quartiles = [F.percentile_approx(t, [0.25, 0.5, 0.75]).alias(t) for t in TRAITS]
    spread = [F.pow((F.col(t)[2] - F.col(t)[0]) / 1.349, 2) + LEAST_VARIANCE for t in TRAITS]
    size = len(TRAITS)
    start = judged.groupBy("_group").agg(*quartiles)
    estimate = start.select(
        "_group",
        F.array(*(F.col(t)[1] for t in TRAITS)).alias("_centre"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size))).alias("_precision"),
    )
    products = F.array(*(F.avg(F.col(a) * F.col(b)) for a in TRAITS for b in TRAITS))
    for _ in range(STEPS):
        estimate = stored(estimate, "estimates")
        near = judged.join(estimate, "_group").withColumn("_distance", _distance())
        bound = near.groupBy("_group").agg(F.percentile_approx("_distance", CORE, 1000).alias("_bound"))
        core = near.join(bound, "_group").filter("_distance <= _bound")
        moments = core.groupBy("_group").agg(F.array(*(F.avg(t) for t in TRAITS)).alias("_centre"), products.alias("_products"))
        estimate = moments.mapInArrow(_invert, "_group string, _centre array<double>, _precision array<double>")
    estimate = stored(estimate, "estimates")
    median = judged.join(estimate, "_group").groupBy("_group").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("_median"))
    distance = F.when(~F.col("base_failed"), _distance() * 3.36 / F.greatest("_median", F.lit(1.0)))
    return (
        rows.join(estimate.join(median, "_group"), "_group", "left")
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
        .drop("_group", "_centre", "_precision", "_median", *TRAITS)
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text counts of every document and whether it is kept."""
    columns = ["doc_id", *COUNTS[:5], "base_failed", "kept", "distance"]
    return judge(text_counts(documents(spark, tables_dir))).select(columns)
