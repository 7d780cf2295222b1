import random
from collections import Counter

from feedviews.llm.spelling import letter_runs, spelling_variants
from tests.llm.helpers import docs_frame


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character parts two words."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts, min_letters, min_count, ratio=5):
    """Compare every word with every other."""
    known = {w: n for w, n in counts.items() if w and len(w) >= min_letters and n >= min_count}
    near = {w: [x for x in known if one_apart(w, x)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-known[x], x), default=None)
        form[w] = best if best is not None and known[best] >= ratio * known[w] else None
    out = {}
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, known[w], len(near[w]), known[form[w]] if form[w] else None)
    return out


def found(frame):
    rows = frame.collect()
    out = {r.word: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def runs_frame(spark, counts):
    return spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string").repartition(4)


def test_random_words_as_a_plain_version(spark):
    rng = random.Random(8)
    counts = Counter()
    for _ in range(700):
        counts["".join(rng.choices("aabé𝛼", k=rng.randint(1, 6)))] = rng.choice([1, 2, 2, 11, 12, 60, 61, 310])
    assert found(spelling_variants(runs_frame(spark, counts), 2, 2)) == brute(counts, 2, 2)
    assert found(spelling_variants(runs_frame(spark, counts), 1, 1)) == brute(counts, 1, 1)


def test_chains_ties_and_long_words(spark):
    long = "ab" * 20_000
    counts = {"lettre": 1, "letters": 30, "letter": 6, "lotters": 30, "lettersx": 900, long: 1, long[1:]: 5, None: 50, "other": 3}
    got = found(spelling_variants(runs_frame(spark, counts), 6, 1))
    assert got == brute(counts, 6, 1)
    assert got["letter"][:2] == ("letters", "lettersx") and got[long][0] == long[1:]


def test_runs_of_letters(spark):
    docs = docs_frame(spark, [(1, "Été ÀB'cD 12x_Y\nx"), (2, None), (3, ""), (4, "…")])
    words = Counter(r.word for r in letter_runs(docs).collect())
    assert words == Counter({"Été": 1, "Àb": 1, "cd": 1, "x": 2, "y": 1})
    assert spelling_variants(letter_runs(docs_frame(spark, []))).count() == 0
