"""Severity of toxic language by ordinal regression.

One weight per text feature serves all grades; ordered thresholds part the grades
(a cumulative-link model).  Features are lower-cased words and their beginnings, so
inflected forms of a word count with it.  The score of a text is its expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.stored import documents
from feedviews.llm.training import Examples, FollowTheLeader, bounded_sample, fit, grouped, logistic
from feedviews.llm.words import LETTERS, slices, spans_hash, words

BITS = 18
#: The model learns from at most so many toxic documents and as many others.
MAX_EXAMPLES = 5_000
#: Grades above 0 (not toxic).
GRADES = 3
#: Word beginnings of these many bytes are features too.
STEMS = (4, 5)


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The text number and the hashed feature of every word and stem, and how many texts there are."""
    found = words(column, LETTERS, lower=True)
    hashes, texts = [found.hash], [found.text_of]
    for size in STEMS:
        long = found.end - found.start > size
        start = found.start[long]
        hashes.append(spans_hash(found.data, start, start + size) + np.uint64(size))
        texts.append(texts[0][long])
    return np.concatenate(texts), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64), len(found)


def featurise(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features, with a value of one: a feature counts once, however often it occurs."""
    first, index, _ = grouped(*word_features(column))
    return first, index, np.ones(len(index))


def severity_grades(examples: Examples, grades: int = GRADES, ratio: float = 20.0) -> np.ndarray:
    """Grades for yes-or-no labels: toxic texts are parted evenly by how many typical features they hold.

    A feature is typical if it is ``ratio`` times as frequent in texts marked toxic as in others.
    """
    toxic = examples.label > 0
    row_of = np.repeat(np.arange(len(examples)), np.diff(examples.first))
    share = [(np.bincount(examples.index[part[row_of]], minlength=1 << BITS) + 0.5) / (part.sum() + 1) for part in (toxic, ~toxic)]
    typical = share[0] > ratio * share[1]
    amount = np.bincount(row_of, examples.value * typical[examples.index], minlength=len(examples))
    if not toxic.any():
        return np.zeros(len(examples), np.int64)
    bounds = np.quantile(amount[toxic], np.arange(1, grades) / grades)
    return np.where(toxic, 1 + np.searchsorted(bounds, amount, side="left"), 0)


def train(examples: Examples, grades: int = GRADES, passes: int = 8, step: float = 0.05) -> np.ndarray:
    """Fit the shared weights and the thresholds, which come last in the result.

    Labels of 0 and 1 only are first parted into grades; other labels are taken as grades.
    """
    labels = examples.label if len(examples) and examples.label.max() > 1 else severity_grades(examples, grades)
    model = FollowTheLeader(1 << BITS, alpha=0.4, l1=3.0)
    cut = 1.0 + np.arange(grades)
    least = 1.0 + 1e-3 * np.arange(grades)  # so a text without any feature, which scores 0, is not toxic
    for _ in range(passes):
        for i in range(len(examples)):
            row, grade = examples.row(i), int(min(labels[i], grades))
            at = examples.index[row]
            weights = model.weights(at)
            score = weights @ examples.value[row]
            below = logistic(cut[grade - 1] - score) if grade else 0.0
            upto = logistic(cut[grade] - score) if grade < grades else 1.0
            model.update(at, weights, (1 - below - upto) * examples.value[row])
            likelihood = max(upto - below, 1e-6)
            if grade:
                cut[grade - 1] -= step * min(below * (1 - below) / likelihood, 1.0)
            if grade < grades:
                cut[grade] += step * min(upto * (1 - upto) / likelihood, 1.0)
            cut = np.maximum.accumulate(np.maximum(cut, least))
    return np.concatenate([model.weights(), cut])


def at_least(column: pa.Array, model: np.ndarray) -> np.ndarray:
    """For each text, the probabilities of reaching grade 1, 2 and so on."""
    first, index, _ = featurise(column)
    score = np.bincount(np.repeat(np.arange(len(column)), np.diff(first)), model[index], minlength=len(column))
    return logistic(score[:, None] - model[None, 1 << BITS :])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """A model learnt from ``labels (doc_id, label)``: grades from 0, or 0 and 1 only.

    Rows without an id or a label are skipped; without any labels no text is toxic.
    """
    return fit(docs, bounded_sample(labels, max_examples), featurise, train)


def score_toxicity(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add expected_severity (0 to the highest grade) and toxic_probability; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("expected_severity double, toxic_probability double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [at_least(part.column("text"), shared.value) for part in slices(pa.record_batch([column], ["text"]))]
            reach = np.concatenate([np.empty((0, len(shared.value) - (1 << BITS))), *parts])
            yield pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, 0].copy())], ["expected_severity", "toxic_probability"])

    scores = F.col("_toxicity")
    return docs.withColumn("_toxicity", score("text")).withColumns(
        {name: scores[name] for name in ("expected_severity", "toxic_probability")}
    ).drop("_toxicity")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected severity, and whether it counts as toxic."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", "expected_severity", "toxic_probability", (F.col("toxic_probability") >= 0.5).alias("toxic"))
