import random
import re
from collections import Counter

from feedviews.llm.quality_rules import COUNTS, judge, judged_documents, text_counts
from tests.llm.helpers import DOCS, docs_frame

WORD = r"[^\x20\x09-\x0D]+"


def brute(text):
    text = text or ""
    found = re.findall(WORD, text)
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    count = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_as_a_plain_version(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n \n", "a", "é 你好\né 你好\n\x1f", "x\n x\nx \nx", "w " * 30_000, "\n", "one\rtwo\x0bthree"]
    texts += ["".join(rng.choices(["a", "b", "é", "*", " ", " ", "\n", "|"], k=rng.randint(1, 120))) for _ in range(400)]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(50)]
    rows = text_counts(docs_frame(spark, enumerate(texts)).withColumnRenamed("n_chars", "n_words")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[c] for c in COUNTS[:5]) == brute(texts[r.doc_id]), repr(texts[r.doc_id])


def test_documents_table(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    for r in judged_documents(spark, f"{data_dir}/sf0.01").collect():
        expected = brute(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.kept and r.base_failed)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(4)

    def text(mark=""):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + mark for _ in range(rng.randint(40, 200))) + "."

    rows = [(i, text("$$" if i % 10 == 0 else ""), None if i % 2 else "en", "web", 0) for i in range(1200)]
    rows += [(5000, None, "xx", None, None), (5001, text(), "xx", None, 0)]
    kept = {r.doc_id: r.kept for r in judge(text_counts(spark.createDataFrame(rows, DOCS))).collect()}
    assert len(kept) == len(rows)
    assert not any(kept[i] for i in range(0, 1200, 10))
    assert sum(kept[i] for i in range(1200) if i % 10) >= 1075
    assert kept[5001] and not kept[5000]
    assert judge(text_counts(docs_frame(spark, []))).count() == 0


def test_few_texts_of_other_languages_are_judged_by_all(spark):
    rng = random.Random(5)

    def text(mark=""):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + mark for _ in range(rng.randint(40, 200))) + "."

    rows = [(i, text(), "en", "web", 0) for i in range(400)] + [(500, text("$$"), "xx", "web", 0), (501, text(), "yy", "web", 0)]
    found = {r.doc_id: r for r in judge(text_counts(spark.createDataFrame(rows, DOCS))).collect()}
    assert len(found) == len(rows) and all(r.distance is not None for r in found.values() if not r.base_failed)
    assert not found[500].kept and found[501].kept


def test_a_small_table_is_judged(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60)) + "." for _ in range(19)]
    rows = [(i, text, "en", "web", 0) for i, text in enumerate([*texts, texts[0].replace(" ", "$$ ")])]
    found = {r.doc_id: r for r in judge(text_counts(spark.createDataFrame(rows, DOCS))).collect()}
    assert all(r.distance is not None for r in found.values())
    assert [i for i, r in found.items() if not r.kept] == [19]
    copies = judge(text_counts(spark.createDataFrame([(i, texts[0 if i else 1], "en", "web", 0) for i in range(12)], DOCS)))
    assert all(r.kept for r in copies.collect())
