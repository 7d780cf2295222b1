"""Fit a model over hashed text features on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedviews.llm.stored import stored
from feedviews.llm.words import slices


@dataclass
class Examples:
    """Sparse rows: row ``i`` has values ``value[first[i]:first[i + 1]]`` at the features ``index`` names."""

    label: np.ndarray
    first: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.label)

    def row(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


#: Turns a text column into sparse rows: first, index, value as in ``Examples``.
Featurise = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class FollowTheLeader:
    """Sparse weights by follow-the-regularised-leader: each update touches one row's features only."""

    size: int
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(self.size), np.zeros(self.size)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def update(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """``weights`` are those at the distinct features ``at`` for which the gradient was taken."""
        n = self.n[at]
        more = n + gradient**2
        self.z[at] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = more


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def grouped(text_of: np.ndarray, index: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's features: where each text's features begin (and the end), the features, their counts."""
    keys, count = np.unique((text_of.astype(np.int64) << 32) | index, return_counts=True)
    return np.searchsorted(keys >> 32, np.arange(texts + 1)), keys & 0xFFFFFFFF, count


def bounded_sample(labels: DataFrame, bound: int) -> DataFrame:
    """At most ``bound`` rows of ``labels (doc_id, label)`` with a label of 0 and as many with a higher one.

    Rows without an id or a label are skipped.  Every run takes the same rows.
    """
    known = labels.select("doc_id", "label").dropna()
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    return known.filter("label = 0").orderBy(*order).limit(bound).union(known.filter("label > 0").orderBy(*order).limit(bound))


def fit(docs: DataFrame, sample: DataFrame, featurise: Featurise, train: Callable[[Examples], np.ndarray]) -> np.ndarray:
    """Featurise the sampled documents in parallel and train on them in one task.

    ``sample (doc_id, label)`` must be bounded, as it is broadcast and as one task reads
    its features.  ``train`` returns the model as one array of doubles.
    """

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            first, index, value = featurise(batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x)) for x in (index.astype(np.int32), value.astype(np.float32))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), *lists], ["doc_id", "label", "index", "value"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema({"label": pa.int32(), "index": pa.list_(pa.int32()), "value": pa.list_(pa.float32())}))
        index, value = table.column("index").combine_chunks(), table.column("value").combine_chunks()
        sizes = index.value_lengths().to_numpy() if len(index) else np.empty(0, np.int64)
        examples = Examples(table.column("label").to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), index.flatten().to_numpy(), value.flatten().to_numpy())
        yield pa.record_batch([pa.array([train(examples).astype("<f8").tobytes()], pa.binary())], ["model"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    rows = rows.select("doc_id", F.col("label").cast("int").alias("label"), "text")
    examples = stored(rows.mapInArrow(features, "doc_id long, label int, index array<int>, value array<float>"), "examples")
    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label", F.xxhash64("index"))
    model = ordered.select("label", "index", "value").mapInArrow(learn, "model binary").collect()
    if not model:  # not one example, so no task ran
        nothing = np.empty(0, np.int64)
        return train(Examples(nothing, np.zeros(1, np.int64), nothing, np.empty(0)))
    return np.frombuffer(model[0]["model"], "<f8")
