"""Group spelling variants: words that differ by one letter, led to their most frequent form.

Every word is a path in a trie of the vocabulary, and its reverse one in a trie of the
reversed words.  Both tries' nodes are numbered, so a pair (node of a beginning, node of an
ending) stands for two strings in a few bytes.  Every word files the pairs around each of
its letters, which is skipped, and the pairs that part it between two letters.  Words that
share a pair are exactly the neighbours:

* both skip a letter: they differ by a replaced letter;
* one skips a letter, the other is parted there: they differ by an inserted letter.

At one pair at most one word is parted, and the words that skip a letter there differ in
it, so a pair never holds more words than there are letters.  The work grows with the
letters of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedviews.llm.stored import stored

#: Runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: A form must be so many times as frequent as its variant.
RATIO = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Beginnings of so many letters are numbered by their letters alone; words that share a
#: longer one are numbered in one task.
_SHORT = 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of Latin letters in ``docs (doc_id, text)``, with A to Z in lower case: doc_id, word."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _number_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted words to the numbers of the trie nodes on their paths, the root first."""
    number = TaskContext.get().partitionId() << 40
    last, path = "", [0]
    for batch in batches:
        paths = []
        for word in batch.column("word").to_pylist():
            same = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                same += 1
            path = path[: same + 1]
            for depth in range(same + 1, len(word) + 1):
                if depth <= _SHORT:  # other tasks may hold the same beginning
                    path.append(-sum((ord(c) + 1) << (21 * i) for i, c in enumerate(word[:depth])))
                else:
                    number += 1
                    path.append(number)
            last = word
            paths.append(path)
        yield pa.record_batch([batch.column("id"), pa.array(paths, pa.list_(pa.int64()))], ["id", "path"])


def trie_paths(words: DataFrame) -> DataFrame:
    """``words (id, word)``, all different, to id and path: the number of the trie node of each beginning of the word."""
    dealt = words.repartition(F.substring("word", 1, _SHORT + 1)).sortWithinPartitions("word")
    return stored(dealt.select("id", "word").mapInArrow(_number_nodes, "id long, path array<long>"), "trie-paths")


def _rank(n: Column | str, id_: Column | str) -> Column:
    """Greatest for the most frequent word, the first in order among equals."""
    return F.struct(F.col(n).alias("n") if isinstance(n, str) else n.alias("n"), F.negative(id_).alias("back"))


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """The number of words one letter away from each of ``vocabulary (id, word, n)``, and the most frequent of them.

    Returns id, n_near and best (n, back: the negative id) for the words that have any.
    ``id`` must follow the words' order.
    """
    ahead = trie_paths(vocabulary.select("id", "word")).withColumnRenamed("path", "ahead")
    back = trie_paths(vocabulary.select("id", F.reverse("word").alias("word"))).withColumnRenamed("path", "back")
    size = F.col("size")

    def skipped(letter: Column, i: Column) -> Column:
        # Skipping either of two equal letters in a row leaves the same string: it counts once.
        last = (i + 1 == size) | (letter != F.get("letters", i + 1))
        return F.struct(F.get("ahead", i).alias("from"), F.get("back", size - i - 1).alias("to"), F.lit(True).alias("skips"), last.alias("counts"))

    def parted(node: Column, i: Column) -> Column:
        return F.struct(node.alias("from"), F.get("back", size - i).alias("to"), F.lit(False).alias("skips"), F.lit(False).alias("counts"))

    paths = vocabulary.join(ahead, "id").join(back, "id").withColumns({"letters": F.split("word", ""), "size": F.length("word")})
    pairs = F.concat(F.transform("letters", skipped), F.transform("ahead", parted))
    filed = paths.select(_rank("n", "id").alias("word"), F.inline(pairs))

    # The whole word is one at most; of the words that skip a letter the first two lead all others.
    whole = F.max(F.when(~F.col("skips"), F.col("word")))
    skips = F.sort_array(F.collect_list(F.when(F.col("skips"), F.struct("word", "counts"))), asc=False)
    shared = filed.groupBy("from", "to").agg(whole.alias("whole"), skips.alias("skips"), F.count(F.lit(1)).alias("size"))
    shared = shared.filter((F.col("size") > 1) & (F.size("skips") > 0))

    def beside(x: Column) -> Column:
        other = F.when(x["word"] == F.col("skips")[0]["word"], F.get("skips", F.lit(1))["word"]).otherwise(F.col("skips")[0]["word"])
        shorter = F.when(x["counts"], F.col("whole"))
        near = F.size("skips") - 1 + shorter.isNotNull().cast("int")
        return F.struct(x["word"].alias("word"), near.alias("near"), F.greatest(other, shorter).alias("best"))

    longer = F.filter("skips", lambda x: x["counts"])
    parted_word = F.struct(F.col("whole").alias("word"), F.size(longer).alias("near"), F.get(longer, F.lit(0))["word"].alias("best"))
    found = shared.select(F.inline(F.concat(F.transform("skips", beside), F.array(parted_word)))).filter("word IS NOT NULL AND near > 0")
    return found.groupBy(F.negative("word.back").alias("id")).agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def spelling_variants(runs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = RATIO) -> DataFrame:
    """Count the words of ``runs (word)`` and lead each to the form that it is probably a variant of.

    Words of at least ``min_letters`` code points that occur ``min_count`` times are
    compared.  Two are near if one inserted, deleted or replaced code point parts them.  A
    word's form is the most frequent word near it (of equals the first in code-point
    order), if that is at least ``ratio`` times as frequent.

    Returns word, form (null if none), root (where following forms ends; the word itself if
    it has none), n (its count), n_near (words near it) and form_n (the form's count).
    Null words are left out.  Further columns are ignored.
    """
    if ratio < 2:
        raise ValueError("the ratio must be at least 2, so that forms lead somewhere")
    counts = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter((F.length("word") >= max(min_letters, 1)) & (F.col("n") >= min_count))
    # Sorted over all partitions, so ids follow the words' order.
    vocabulary = stored(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    words = vocabulary.join(neighbours(vocabulary), "id", "left")
    leads = F.col("best.n") >= ratio * F.col("n")
    words = words.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.negative("best.back")).alias("form_id"))
    words = stored(words, "near-words")

    roots = words.filter("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id"))
    while True:  # each pass doubles the steps taken; counts multiply with every step, so they are few
        roots = stored(roots, "roots")
        next_ = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("_next"))
        further = roots.join(next_, "root_id", "left")
        if further.filter("_next IS NOT NULL").isEmpty():
            break
        roots = further.select("id", F.coalesce("_next", "root_id").alias("root_id"))
    forms = vocabulary.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = roots.join(vocabulary.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return words.join(forms, "form_id", "left").join(ends, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
