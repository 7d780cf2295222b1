"""Find credentials in whole texts, and cut them out.

Three fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Beyond these, long strings of one character class count as secrets
if they look random: a window slides over the string, its character counts are updated by
the character that enters and the one that leaves, and the Shannon entropy of the counts
must reach the class's bound in some window.  Strings on the allow-list are passed over.
Keys of digits and letters of one case draw on fewer characters than base64 and reach
less entropy, so they have a bound of their own, and are also found behind a prefix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedviews.llm.stored import documents

#: Fixed patterns by kind.  ``hex`` and ``access`` state their least length in the pattern,
#: which finds the same strings as dropping shorter matches afterwards.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
}
#: Least length of an assigned value (the second group).
MIN_VALUE = 12

#: Characters in a window, and so the least length of a candidate string.
WINDOW = 20
_BASE64 = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
#: Character classes: the strings to look at, and the least entropy in bits a character.
CLASSES = {
    "random_hex": (rf"(?<![0-9A-Fa-f])[0-9A-Fa-f]{{{WINDOW},}}+", 3.0),
    "random_base64": (_BASE64, 3.9),
    "random_one_case": (_BASE64, 3.5),
}
#: The parts between separators by which a string of the last class is judged: digits and letters
#: of one case, not all hexadecimal, with a number amid letters (words often have one at an end).
ONE_CASE = "|".join(
    rf"(?<![A-Za-z0-9])(?=[{a}-{z}0-9]*[{g}-{z}])(?=[{a}-{z}0-9]*[{a}-{z}][0-9]+[{a}-{z}])[{a}-{z}0-9]{{{WINDOW},}}+(?![A-Za-z0-9])"
    for a, g, z in ("agz", "AGZ")
)
#: Paths and identifiers in lower case; they are passed over unless a part looks random by itself.
PATHS = r"^[a-z0-9]+([/_=-]+[a-z0-9]+)+/?$"
#: Strings that are no secrets although they may look random.
ALLOWED = (
    r"^[A-Za-z]+$",  # words run together
    r"^[0-9]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    PATHS,
    r"(?i)example|placeholder|changeme",
)

_BLANK = "<SECRET>"


def _running(items: Column, zero: Column, step) -> Column:
    """The state after each item of a fold that starts at ``zero``.

    An array that grows by one is copied each time, so the items are folded in about
    sqrt(n) chunks of sqrt(n): first for the state at which each chunk begins, then within.
    """

    def states(begin: Column, part: Column) -> Column:
        grown = F.aggregate(part, F.array(begin), lambda found, item: F.concat(found, F.array(step(F.element_at(found, -1), item))))
        return F.slice(grown, F.lit(2), F.size(part))

    def in_chunks(parts: Column) -> Column:
        begins = F.aggregate(parts, F.array(zero), lambda found, part: F.concat(found, F.array(F.aggregate(part, F.element_at(found, -1), step))))
        return F.flatten(F.zip_with(parts, F.slice(begins, F.lit(1), F.size(parts)), lambda part, begin: states(begin, part)))

    def cut(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.size(items) - 1, width), lambda i: F.slice(items, i + 1, width))

    return _bound(_bound(items, cut), in_chunks)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _found(text: Column, matches: Column, pattern: str, keep) -> Column:
    """Start, end and value of each match that ``keep`` accepts.

    Splitting at the same pattern gives the texts between matches; lengths add up to positions.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct((F.length(gap) + F.length(value)).alias("length"), value.alias("value")))

    def spans(pairs: Column) -> Column:
        ends = _running(pairs, F.lit(0), lambda at, pair: at + pair["length"])
        return F.zip_with(pairs, ends, lambda pair, end: F.struct((end - F.length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value")))

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.size(matches) == 0, empty).otherwise(F.filter(_bound(pairs, spans), lambda span: keep(span["value"])))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits a character, of any window of an ASCII string."""
    weigh = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    # Characters go by their place among the string's different ones, so there are few counts.
    letters = F.split(value, "")
    codes = _bound(letters, lambda letters: _bound(F.array_distinct(letters), lambda known: F.transform(letters, lambda c: F.array_position(known, c).cast("int") - 1)))

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = codes[i], F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(-1))
            more = state["counts"][enters]
            total = state["total"] + weigh[more + 1] - weigh[more]
            fewer = F.get(state["counts"], leaves) + (enters == leaves).cast("int")
            total = F.when(leaves < 0, total).otherwise(total - F.get(weigh, fewer) + F.get(weigh, fewer - 1))
            counts = F.transform(state["counts"], lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int"))
            entropy = F.when(i >= window - 1, math.log2(window) - total / window).otherwise(F.lit(0.0))
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

        begin = F.struct(F.array_repeat(F.lit(0), F.array_max(codes) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), begin, step, lambda state: state["best"])

    return _bound(codes, slide)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add one array column of spans (start, end, value) for each kind to ``docs (text, ...)``.

    Columns are named ``secrets_<kind>``.  Positions count code points, the end is
    exclusive.  Spans of one kind do not overlap, those of two kinds may.  A null text
    counts as empty and has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = {**PATTERNS, **{kind: pattern for kind, (pattern, _) in CLASSES.items()}}
    matched = docs.withColumns({f"_{kind}": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in kinds.items()})

    def keep(kind: str):
        if kind == "assign":
            return lambda value: F.length(F.regexp_extract(value, PATTERNS[kind], 2)) >= MIN_VALUE
        return lambda value: F.lit(True)

    spans = {f"secrets_{kind}": _found(text, F.col(f"_{kind}"), pattern, keep(kind)) for kind, pattern in kinds.items()}
    found = matched.withColumns(spans).drop(*(f"_{kind}" for kind in kinds))

    def random(kind: str, bound: float):
        by_part = kind == "random_one_case"

        def test(span: Column) -> Column:
            listed = F.lit(False)
            for pattern in allowed:
                if not (by_part and pattern == PATHS):
                    listed = listed | span["value"].rlike(pattern)
            parts = F.regexp_extract_all(span["value"], F.lit(ONE_CASE), F.lit(0)) if by_part else F.array(span["value"])
            return F.when(listed, F.lit(False)).otherwise(F.exists(parts, lambda part: highest_entropy(part) >= bound))

        return test

    return found.withColumns({f"secrets_{kind}": F.filter(f"secrets_{kind}", random(kind, bound)) for kind, (_, bound) in CLASSES.items()})


def _in_order(kinds: list[str]) -> Column:
    """The spans of all kinds by start, then kind as listed."""

    def tag(order: int, kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))

    parts = [F.transform(f"secrets_{kind}", tag(order, kind)) for order, kind in enumerate(kinds)]
    return F.array_sort(F.concat(*parts))


def span_list(kinds: list[str]) -> Column:
    """All spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(_in_order(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def blank_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret in ``text`` by a mark; overlapping spans get one mark. Other texts stay as they are."""
    found = find_secrets(docs)
    kinds = [*PATTERNS, *CLASSES]
    text = F.col("text")

    def blanked(spans: Column, letters: Column) -> Column:
        # Four bytes a character, so a piece is found without going through the text before it.
        def piece(begin: Column, end: Column) -> Column:
            return F.decode(F.substring(letters, 4 * begin + 1, 4 * (end - begin)), "UTF-32")

        def joined(reached: Column) -> Column:
            before = F.concat(F.array(F.lit(0)), reached)
            gaps = F.transform(spans, lambda span, i: F.struct(before[i].alias("begin"), span["start"].alias("end")))
            # A span that begins before an earlier one's end gets no mark of its own.
            kept = F.transform(F.filter(gaps, lambda gap: gap["end"] >= gap["begin"]), lambda gap: piece(gap["begin"], gap["end"]))
            last = F.element_at(reached, -1)
            return F.concat(F.array_join(kept, _BLANK), F.lit(_BLANK), piece(last, F.length(letters) / 4))

        return _bound(_running(spans, F.lit(0), lambda at, span: F.greatest(at, span["end"])), joined)

    clean = _bound(_in_order(kinds), lambda spans: F.when(F.size(spans) > 0, _bound(F.encode(text, "UTF-32"), lambda letters: blanked(spans, letters))).otherwise(text))
    return found.withColumn("text", clean).select(docs.columns)


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every text of the documents table."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(F.size(f"secrets_{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(span_list([*PATTERNS]), 256).alias("base_sha256"),
        span_list([*PATTERNS, *CLASSES]).alias("spans"),
    )
