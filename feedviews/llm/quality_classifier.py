"""Text quality from a logistic regression over hashed word n-grams.

Features are runs of one and two words, and runs of up to three word forms: a form says
how a word begins and ends, whether it is in capitals, how long it is and whether it
repeats the word before, so junk made of unseen words is recognised too.  The weights are
learnt with follow-the-regularised-leader updates; a score is the dot product of
a text's feature shares with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.stored import documents
from feedviews.llm.training import Examples, FollowTheLeader, bounded_sample, fit, grouped, logistic
from feedviews.llm.words import Words, mix, slices, words

BITS = 18
#: The model learns from at most so many documents of either label.
MAX_EXAMPLES = 2_500
#: A text is good if its score is at least this.
THRESHOLD = 0.3
#: Feature shares are multiplied by this, so that typical values are near one.
SCALE = 20.0


def _forms(found: Words) -> np.ndarray:
    """A number for how each word looks."""
    kind = np.zeros(256, np.uint64)
    for group, characters in enumerate((range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), range(128, 256)), 1):
        kind[list(characters)] = group
    ends = np.where(kind > 0, kind, np.arange(256, dtype=np.uint64) + np.uint64(8))  # punctuation stands for itself
    capitals = np.concatenate([[0], np.cumsum(kind[found.data] == 2)])
    length = found.end - found.start
    upper = (capitals[found.end] - capitals[found.start]) * 2 > length
    again = np.zeros(len(length), bool)
    again[1:] = found.hash[1:] == found.hash[:-1]
    form = kind[found.data[found.start]] + np.uint64(8) * ends[found.data[found.end - 1]]
    for part, size in ((upper & (length > 1), 2), (again, 2), (np.minimum(length // 3, 7), 8)):
        form = form * np.uint64(size) + part.astype(np.uint64)
    return mix(form + np.uint64(1 << 40))


def ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The text number and the hashed feature of every n-gram, and how many texts there are."""
    found = words(column)
    looks = Words(found.data, found.texts, found.start, found.end, _forms(found), found.first)
    grams = [part.ngrams(n) for part, sizes in ((found, (1, 2)), (looks, (1, 2, 3))) for n in sizes]
    index = np.concatenate([h for h, _ in grams]) >> np.uint64(64 - BITS)
    return np.concatenate([t for _, t in grams]), index.astype(np.int64), len(found)


def featurise(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's features with their share of its n-grams."""
    text_of, index, texts = ngram_features(column)
    first, index, count = grouped(text_of, index, texts)
    total = np.maximum(np.bincount(text_of, minlength=texts), 1)
    return first, index, count * SCALE / np.repeat(total, np.diff(first))


def train(examples: Examples, passes: int = 2) -> np.ndarray:
    """Logistic regression by follow-the-regularised-leader; the last weight is the bias."""
    model = FollowTheLeader((1 << BITS) + 1)
    for _ in range(passes):
        for i in range(len(examples)):
            row = examples.row(i)
            at, x = np.append(examples.index[row], 1 << BITS), np.append(examples.value[row], 1.0)
            weights = model.weights(at)
            model.update(at, weights, (logistic(weights @ x) - examples.label[i]) * x)
    return model.weights()


def score_column(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The score of each text: 0 to 1, higher for better texts; that of an empty text is the bias alone."""
    text_of, index, texts = ngram_features(column)
    total = np.maximum(np.bincount(text_of, minlength=texts), 1)
    sums = np.bincount(text_of, weights[index], minlength=texts)
    return logistic(sums * SCALE / total + weights[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Weights learnt from ``labels (doc_id, label)``, where 1 marks a good document.

    Rows without an id or a label are skipped; with no labels at all every score is 0.5.
    """
    return fit(docs, bounded_sample(labels, max_examples), featurise, train)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality_score`` to documents; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [score_column(part.column("text"), shared.value) for part in slices(pa.record_batch([column], ["text"]))]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return docs.withColumn("quality_score", score("text"))


def held_out(doc_id: str = "doc_id"):
    """One document in five, by the CRC-32 of its id; models learn from the others only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that a model may learn from."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from learning."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, quality_labels(spark, tables_dir)))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
