import zlib

import numpy as np
import pyarrow as pa

from feedviews.llm import language_id
from feedviews.llm.language_id import HASHES, SLOTS, LanguageFilters, fit_languages, identify_languages, languages_of_documents, letter_ngrams
from tests.llm.helpers import docs_frame

SENTENCES = {
    "en": "the house stands near the old river and the water runs past it every day",
    "de": "das alte Haus steht nahe am Fluss und das Wasser fließt jeden Tag daran vorbei",
    "fr": "la vieille maison se trouve près de la rivière et l'eau coule à côté chaque jour",
}


def taught(spark, **more):
    rows = [(n, text, lang) for n, (lang, text) in enumerate((SENTENCES | more).items())]
    return fit_languages(spark.createDataFrame([*rows, (90, "nobody says what this is", None)], "doc_id long, text string, lang string"))


def test_held_out_documents(spark, data_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang").collect()}
    rows = languages_of_documents(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    right = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]
    assert len(right) > 200 and sum(right) >= 0.99 * len(right)


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: "12 — 34 €!", 4: "THE WATER", 5: "À CÔTÉ DE LA MAISON", 6: "Ж", 7: "das Wasser " * 200_000, 8: "of the river"}
    rows = identify_languages(docs_frame(spark, [*texts.items(), (8, "das Haus")]), taught(spark)).collect()
    found = sorted((r.doc_id, r.lang_pred) for r in rows)
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "fr"), (6, "de"), (7, "de"), (8, "de"), (8, "en")]
    assert {r.doc_id: r.score for r in rows}[6] == 0


def test_more_languages_than_bits_in_a_number(spark):
    more = {f"x{chr(97 + i // 26)}{chr(97 + i % 26)}": " ".join(f"q{chr(97 + i // 26)}{x}{chr(97 + i % 26)}" for x in "aeiou") for i in range(90)}
    filters = taught(spark, **more)
    assert len(filters.languages) == 93
    rows = identify_languages(docs_frame(spark, [(i, text) for i, text in enumerate(more.values())]), filters).collect()
    assert [r.lang_pred for r in sorted(rows, key=lambda r: r.doc_id)] == list(more)


def test_nothing_to_learn_from(spark):
    empty = docs_frame(spark, [])
    assert identify_languages(docs_frame(spark, [(1, "text")]), fit_languages(empty)).first().lang_pred == "und"
    assert identify_languages(empty, taught(spark)).count() == 0


def some_filters(texts):
    """Two languages: one knows the n-grams of the first half of ``texts``, one those of the rest."""
    masks = np.zeros((1, SLOTS), np.uint64)
    for language, known in enumerate((texts[: len(texts) // 2], texts[len(texts) // 2 :])):
        for i in range(HASHES):
            masks[0, language_id._slot(letter_ngrams(pa.array(known, pa.string()))[0], i)] |= np.uint64(1 << language)
    return LanguageFilters(["aa", "bb"], masks)


def test_every_ngram_of_a_text_counts():
    texts = [None, "", "  ", "12 3", "a", "ab", "abc d abc", " x  yz\n\nyz", "é", "日本語。x", "a-b c'd", "ab7cd\tab", "z" * 50, "ab abc ab"]
    filters = some_filters(texts)
    language, score = filters.predict(pa.array(texts))
    for i, text in enumerate(texts):
        hashes, _ = letter_ngrams(pa.array([text], pa.string()))
        mask = np.bitwise_and.reduce([filters.masks[0][language_id._slot(hashes, k)] for k in range(HASHES)])
        found = np.array([np.count_nonzero(mask & np.uint64(1 << n)) for n in range(2)])
        hits = np.maximum(found - filters.false_rate * len(hashes), 0) / (1 - filters.false_rate)
        assert (language[i], score[i]) == (hits.argmax(), hits.max() / max(hits.sum(), 1e-9))


def test_repeated_words_are_looked_up_once(monkeypatch):
    filters, looked_up, slot = some_filters(["river water", "Fluss Wasser"]), [], language_id._slot
    monkeypatch.setattr(language_id, "_slot", lambda hashes, i: looked_up.append(len(hashes)) or slot(hashes, i))
    language, _ = filters.predict(pa.array(["river water " * 1000, "Wasser " * 500]))
    assert list(language) == [0, 1]
    assert max(looked_up) < 30
