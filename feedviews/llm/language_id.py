"""Name the language of a text by Bloom filters of each language's n-grams.

The filters of up to 64 languages are bit-sliced: one number a slot, in which each language
has a bit.  Looking an n-gram up is an AND of a few slots and returns all languages that
contain it at once.  Counting the bits over a text gives each language its number of known
n-grams; from these the number that its filter would report for n-grams it has never seen
is taken off, and the language with most left wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.stored import documents, stored
from feedviews.llm.words import LETTERS, buffers, mix, slices

#: Lengths of n-grams in bytes.  A space stands for either end of a word.
SIZES = (3, 4)
#: About so many documents of each language are learned from.
SAMPLE = 1000
#: An n-gram belongs to a language if it makes up this share of the language's n-grams and is
#: at least half as common there as in any other, so that stray words do not count.
LEAST_SHARE = 1e-5
LEAST_OF_BEST = 0.5

SLOTS = 1 << 20
HASHES = 4
UNKNOWN = "und"

_SPACE = ord(" ")
_WORD_BYTES = np.where(LETTERS, np.arange(256), _SPACE).astype(np.uint8)
_WORD_BYTES[ord("0") : ord("9") + 1] = _SPACE


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of all texts, and for every word in the texts its number among them and its text number."""
    data, texts = buffers(column)
    spaced = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(texts), pa.py_buffer(_WORD_BYTES[data]))
    split = pc.ascii_split_whitespace(spaced)
    numbered = split.flatten().dictionary_encode()
    text_of = np.repeat(np.arange(len(column)), pc.list_value_length(split).to_numpy())
    return numbered.dictionary, numbered.indices.to_numpy(), text_of


def letter_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every n-gram within a word, and its text number; null texts have none."""
    data, texts = buffers(column)
    text_of = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    place = np.arange(len(data)) + text_of + 1  # leaves a space around every text
    line = np.full(len(data) + len(texts), _SPACE, np.uint8)
    line[place] = _WORD_BYTES[data]
    owner = np.zeros(len(line), np.int64)
    owner[place] = text_of
    space = line == _SPACE
    hashes, owners = [], []
    for size in SIZES:
        count = max(len(line) - size + 1, 0)
        key, inside = np.full(count, size, np.uint64), np.ones(count, bool)
        for i in range(size):
            key = (key << np.uint64(8)) | line[i : i + count]
            if 0 < i < size - 1:
                inside &= ~space[i : i + count]
        hashes.append(mix(key[inside]))
        owners.append(owner[1 : count + 1][inside])  # the second byte is a letter
    return np.concatenate(hashes), np.concatenate(owners)


def _slot(hashes: np.ndarray, i: int) -> np.ndarray:
    return (mix(hashes + np.uint64(i)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[w]`` holds the filters of languages ``64 * w`` to ``64 * w + 63``, the most common language first."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self) -> None:
        bits = [np.count_nonzero(self._bit(self.masks[i // 64], i)) for i in range(len(self.languages))]
        self.false_rate = (np.array(bits, float) / SLOTS) ** HASHES

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks >> np.uint64(language % 64)) & np.uint64(1)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of the likeliest language and its share of all languages' n-grams.

        N-grams lie within words, and texts repeat most of their words and nearly all n-grams, so only
        different words are cut into n-grams, and only different n-grams are looked up.
        """
        words, word, text_of = distinct_words(column)
        hashes, word_of = letter_ngrams(words)
        numbered = pa.array(hashes).dictionary_encode()
        hashes, ngram = numbered.dictionary.to_numpy(), numbered.indices.to_numpy()

        def per_text(weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(text_of, np.bincount(word_of, weights, len(words))[word], len(column))

        slots = [_slot(hashes, i) for i in range(HASHES)]
        known = [np.bitwise_and.reduce([masks[slot] for slot in slots]) for masks in self.masks]
        total = per_text()
        hits = np.empty((len(self.languages), len(column)))
        for i, rate in enumerate(self.false_rate):
            found = per_text(self._bit(known[i // 64], i)[ngram])
            hits[i] = np.maximum(found - rate * total, 0) / max(1 - rate, 1e-9)
        return hits.argmax(axis=0), hits.max(axis=0) / np.maximum(hits.sum(axis=0), 1e-9)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageFilters:
    """Build filters from ``docs (doc_id, text, lang)``; rows without a lang teach nothing.

    Of each language the documents whose id has one of the smallest hashes are taken, about
    ``sample`` of them, so every run takes the same.  The number of languages must be such
    that their filters (a bit each in 2^20 slots) fit in memory.
    """
    spark = docs.sparkSession
    named = docs.filter("lang IS NOT NULL")
    counts = stored(named.groupBy("lang").agg(F.count(F.lit(1)).alias("_docs")), "languages")
    languages = [r["lang"] for r in sorted(counts.collect(), key=lambda r: (-r["_docs"], r["lang"]))]
    number = {name: i for i, name in enumerate(languages)}

    def ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, text_of = letter_ngrams(batch.column("text"))
            language = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)[text_of]
            for i in np.unique(language):
                found, count = np.unique(hashes[language == i], return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(found), i)), pa.array(found.view(np.int64)), pa.array(count)], ["language", "ngram", "n"])

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) * F.col("_docs") < (1 << 32) * sample
    learned = named.join(F.broadcast(counts), "lang").filter(chosen).select(F.lower("text").alias("text"), "lang")
    found = learned.mapInArrow(ngrams, "language long, ngram long, n long").groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    found = stored(found, "ngram-counts")
    totals = found.groupBy("language").agg(F.sum("n").alias("_total"))
    shares = found.join(F.broadcast(totals), "language").withColumn("share", F.col("n") / F.col("_total")).filter(F.col("share") >= LEAST_SHARE)
    best = shares.groupBy("ngram").agg(F.max("share").alias("_best"))
    members = shares.join(best, "ngram").filter(F.col("share") >= LEAST_OF_BEST * F.col("_best")).select("language", "ngram")

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, hashes = batch.column("language").to_numpy(), batch.column("ngram").to_numpy().view(np.uint64)
            bit = (np.uint64(1) << (language % 64).astype(np.uint64)).view(np.int64)
            for i in range(HASHES):
                yield pa.record_batch([pa.array(language // 64), pa.array(_slot(hashes, i)), pa.array(bit)], ["part", "slot", "mask"])

    filled = members.mapInArrow(slots, "part long, slot long, mask long").groupBy("part", "slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    part, slot, mask = (filled.column(c).to_numpy() for c in ("part", "slot", "mask"))
    masks[part, slot] = mask.view(np.uint64)
    return LanguageFilters(languages, masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs (doc_id, text)`` as doc_id, lang_pred and score, one row per row.

    A null text or one without a letter is of language ``und`` with score 0, as is every
    text if no language is known.  A text with letters but without a known n-gram gets the
    most common language and score 0.  ``score`` is the winner's share of the n-grams
    counted for any language.
    """
    if not filters.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.masks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageFilters(*shared.value)
        names = pa.array([*known.languages, UNKNOWN], pa.string())
        for batch in (part for whole in batches for part in slices(whole)):
            language, score = known.predict(batch.column("text"))
            worded = batch.column("worded").to_numpy(zero_copy_only=False)
            language = np.where(worded, language, len(known.languages))
            yield pa.record_batch([batch.column("doc_id"), names.take(pa.array(language)), pa.array(np.where(worded, score, 0.0))], ["doc_id", "lang_pred", "score"])

    worded = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"), worded.alias("worded"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of the documents table, learned from three quarters of them.

    ``held_out`` marks the documents that nothing was learned from, by a hash of their id.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
