import random

import numpy as np
import pytest

from feedviews.llm.quality_classifier import fit_quality, score_quality, scored_documents
from feedviews.llm.toxicity import fit_toxicity, graded_documents, score_toxicity
from tests.llm.helpers import docs_frame

ODD = [(9000, None), (9001, ""), (9002, "\n\t "), (9003, "word " * 40_000), (None, "no id"), (9004, "twice"), (9004, "twice")]


def corpus(count, mark, every=3):
    """Made-up texts; every third one is changed by ``mark``, and labelled 1."""
    rng = random.Random(7)
    syllables = ["ta", "ne", "ri", "so", "mu", "la"]
    rows, labels = [], []
    for i in range(count):
        text = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(30, 90))]
        labels.append((i, int(i % every == 0)))
        rows.append((i, " ".join(mark(rng, text) if i % every == 0 else text)))
    return rows, labels


def test_quality_separates_held_out_texts(spark):
    rows, labels = corpus(600, lambda rng, text: [w.capitalize() + "." if k % 9 == 0 else w for k, w in enumerate(text)])
    docs = docs_frame(spark, rows + ODD).withColumnRenamed("lang", "label")
    known = spark.createDataFrame(labels[:400] + [(None, 1), (5, None)], "doc_id long, label int")
    model = fit_quality(docs, known)
    assert np.array_equal(model, fit_quality(docs, known))
    scored = score_quality(docs, model)
    assert scored.columns == [*docs.columns, "quality_score"]
    scores = {r.doc_id: r.quality_score for r in scored.collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, y in labels[400:]]) > 0.95
    assert scores[9000] == scores[9001] == scores[9002] and all(0 <= s <= 1 for s in scores.values())


def test_severity_rises_with_the_number_of_insults(spark):
    insults = [a + b for a in ("grumb", "snark", "blorf", "quizz") for b in ("le", "ish!", "er")]  # made up

    def insult(rng, text):
        for word in rng.sample(insults, rng.randint(2, 12)):
            text[rng.randrange(len(text))] = word.capitalize()
        return text

    rows, labels = corpus(1800, insult)
    docs = docs_frame(spark, rows + ODD).withColumnRenamed("lang", "expected_severity").drop("expected_severity")
    scored = score_toxicity(docs, fit_toxicity(docs, spark.createDataFrame(labels[:1500], "doc_id long, label int"))).collect()
    got = {r.doc_id: r for r in scored}
    assert len(scored) == len(rows) + len(ODD)
    assert np.mean([(got[i].toxic_probability >= 0.5) == y for i, y in labels[1500:]]) > 0.95
    amount = [(sum(w.lower() in insults for w in t.split()), got[i].expected_severity) for i, t in rows[1500:]]
    assert np.mean([s for n, s in amount if n >= 8]) > np.mean([s for n, s in amount if 1 <= n <= 3]) + 0.5
    assert got[9000].toxic_probability == got[9001].toxic_probability < 0.5


def test_no_labels_or_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, label int")
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        model = fit(docs_frame(spark, ODD), none)
        assert score(docs_frame(spark, ODD), model).count() == len(ODD)
        assert score(docs_frame(spark, []), model).count() == 0


@pytest.mark.parametrize("job, label, verdict", [(scored_documents, "quality", "predicted"), (graded_documents, "toxic", "toxic")])
def test_documents_table(spark, data_dir, job, label, verdict):
    folder = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in job(spark, folder).collect() if r.doc_id in labels and r.asDict().get("held_out", True)]
    for y in (0, 1):
        assert np.mean([int(r[verdict]) == y for r in rows if labels[r.doc_id] == y]) > 0.95
