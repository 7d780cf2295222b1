"""Delete runs of lines that occur earlier in the corpus.

Every text is a sequence of line ids.  Suffixes of all sequences are ranked by prefix
doubling: two suffixes have the same rank at level k if their first 2^k lines are equal,
and the rank is the first position in the corpus where these lines stand.  Suffixes of
equal rank are the intervals of the suffix array whose common prefix has at least
2^k lines; two overlapping blocks of 2^k lines give the intervals of any length between.
Suffixes that are alone at a level leave the ranking, so each level is smaller.

A run counts from ``min_words`` words.  Every line of a longer repeated run lies in a
shortest such run that starts or ends at some line, so these settle what to delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.stored import documents, stored

#: A repeated run is deleted if it has at least so many words.
MIN_WORDS = 50

_WHITE = r"[\x20\x09-\x0D]+"
_DOC = ["_doc", "_text"]


def _shortest(lines: Column, min_words: int) -> Column:
    """How many of the lines, from the first on, hold ``min_words`` words; null if all hold fewer."""

    def add(state: Column, line: Column) -> Column:
        more = F.struct((state["words"] + line["words"]).alias("words"), (state["lines"] + 1).alias("lines"))
        return F.when(state["words"] >= min_words, state).otherwise(more)

    begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
    return F.aggregate(lines, begin, add, lambda s: F.when(s["words"] >= min_words, s["lines"]))


def _keyed(docs: DataFrame) -> DataFrame:
    """Add the key of a text: its document's id and its hash, so rows that repeat an id stay apart."""
    return docs.withColumns({"_doc": F.coalesce("doc_id", F.lit(-(1 << 63))), "_text": F.xxhash64("text")})


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a word: its place ``at`` among these, its id, and the shortest runs from and up to it."""

    def line(text: Column, number: Column) -> Column:
        count = F.size(F.filter(F.split(text, _WHITE), lambda word: word != ""))
        return F.struct(number.alias("number"), F.unhex(F.md5(text)).alias("id"), count.alias("words"))

    worded = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["words"] > 0)
    # A run has at most min_words lines, as each has a word.
    texts = _keyed(docs).select(*_DOC, worded.alias("_lines")).dropDuplicates(_DOC)

    def runs(x: Column, i: Column) -> Column:
        here = F.slice("_lines", i + 1, F.lit(min_words))
        first = F.greatest(i + 2 - min_words, F.lit(1))
        until = F.reverse(F.slice("_lines", first, i + 2 - first))
        return F.struct(i.alias("at"), x["number"].alias("number"), x["id"].alias("id"), _shortest(here, min_words).alias("ahead"), _shortest(until, min_words).alias("back"))

    return texts.select(*_DOC, F.inline(F.transform("_lines", runs)))


def _first_of(rows: DataFrame, key: list[str], place: Column) -> DataFrame:
    """The first place of each key that occurs more than once."""
    return rows.groupBy(*key).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("_count")).filter("_count > 1").drop("_count")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The numbers (from 0) of the lines to delete from each text that has any.

    Copies are ordered by doc_id, then by line; the first one stays, also where a later
    one overlaps it.
    """
    place = F.struct(*_DOC, "at")
    lines = stored(_lines(docs, min_words), "lines")
    ranks = lines.join(_first_of(lines, ["id"], place), "id").withColumnRenamed("first", "rank").drop("id")
    ranks = stored(ranks, "line-ranks")
    runs = ranks.select(*_DOC, "at", F.col("ahead").alias("size")).union(ranks.select(*_DOC, F.col("at") - F.col("back") + 1, "back"))
    runs = stored(runs.filter("size IS NOT NULL").distinct(), "line-runs")
    longest = runs.agg(F.max("size")).first()[0] or 0
    later = []
    block = 1
    while block <= longest:
        here = runs.filter((F.col("size") >= block) & (F.col("size") < 2 * block))
        head = ranks.select(*_DOC, "at", F.col("rank").alias("head"))
        tail = ranks.select(*_DOC, F.col("at").alias("_tail"), F.col("rank").alias("tail"))
        named = here.join(head, [*_DOC, "at"]).withColumn("_tail", F.col("at") + F.col("size") - block).join(tail, [*_DOC, "_tail"])
        named = stored(named, "named-runs")
        key = ["size", "head", "tail"]
        copies = named.join(_first_of(named, key, place), key).filter(place != F.col("first"))
        # A copy may overlap the first one, as in a line said many times over; what they share stays.
        same_text = (F.col("first._doc") == F.col("_doc")) & (F.col("first._text") == F.col("_text"))
        begin = F.when(same_text, F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
        later.append(copies.select(*_DOC, begin.alias("at"), (F.col("at") + F.col("size")).alias("end")))
        if 2 * block <= longest:
            next_ = ranks.select(*_DOC, (F.col("at") - block).alias("at"), F.col("rank").alias("follows"))
            pairs = stored(ranks.join(next_, [*_DOC, "at"]), "rank-pairs")
            doubled = pairs.join(_first_of(pairs, ["rank", "follows"], place), ["rank", "follows"])
            ranks = stored(doubled.drop("rank", "follows").withColumnRenamed("first", "rank"), "line-ranks")
        block *= 2
    if not later:
        return lines.select(*_DOC, F.array("number").alias("deleted_lines")).limit(0)
    spans = later[0]
    for more in later[1:]:
        spans = spans.union(more)
    deleted = spans.select(*_DOC, F.explode(F.sequence("at", F.col("end") - 1)).alias("at")).distinct()
    numbers = lines.select(*_DOC, "at", "number").join(deleted, [*_DOC, "at"])
    return numbers.groupBy(*_DOC).agg(F.sort_array(F.collect_list("number")).alias("deleted_lines"))


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut repeated runs out of ``text`` and add deleted_lines, their line numbers (from 0).

    Lines are parted by ``\\n``; lines without a word neither match nor part a run.
    Every row stays, also if no line is left.  A null text stays null.  Rows that repeat
    both doc_id and text are treated alike, as one text.
    """
    marked = _keyed(docs).join(repeated_lines(docs, min_words), _DOC, "left")

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("deleted_lines"))
        return F.array_join(F.transform(left, lambda number: lines[number]), "\n")

    rest = F.transform(F.array(F.split("text", "\n")), without)[0]  # the one-element array binds the lines
    text = F.when(F.col("deleted_lines").isNull(), F.col("text")).otherwise(rest)
    deleted = F.coalesce("deleted_lines", F.array().cast("array<int>"))
    return marked.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns), deleted.alias("deleted_lines"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without later copies of repeated line runs."""
    return delete_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
