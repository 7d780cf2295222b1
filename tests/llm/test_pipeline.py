import random
from collections import defaultdict

import corpus_pipeline
from tests.llm.helpers import docs_frame


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema.simpleString() == docs.schema.simpleString()
        before, after = ({r.doc_id for r in frame.select("doc_id").collect()} for frame in (docs, left))
        assert after <= before
        if name == "quality classifier":
            good = {i for i in before if labels.get(i) == 1}
            assert len(good & after) >= 0.98 * len(good)
            assert len({i for i in after if labels.get(i) == 0}) <= 0.1 * len({i for i in before if labels.get(i) == 0})


def test_copies_secrets_and_odd_rows(spark, tmp_path):
    rng = random.Random(9)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 9))) for _ in range(n))

    long, near = text(80), text(45).split()
    rows = [(1, long), (2, long), (3, " ".join(near)), (4, " ".join([*near[:-1], "changed"])), (5, f"{text(10)} token=abcdef123456"), (6, None), (7, ""), (None, text(9))]
    docs = docs_frame(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert len(r.ids) == r.length
        pieces[r.doc_id] += r.length
    assert set(pieces) == {1, 3, 5, 6, 7, None}
    assert pieces[6] == pieces[7] == 1
    blanked = corpus_pipeline.remove_secrets(spark, docs, str(tmp_path)).filter("doc_id = 5").first()
    assert blanked.text.endswith(" <SECRET>") and blanked.n_chars == len(blanked.text)
